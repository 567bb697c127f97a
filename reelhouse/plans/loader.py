"""The full-refresh load: one enrichment run, then the four warehouse tables rebuilt whole.

The warehouse's journal holds each load's run id from its start.  A load that
stopped part-way is finished by the next call with the same inputs and budget:
if its log append completed, no lookup is made again; otherwise the same batch
is asked and appended once.  All tables are then written anew and change
together, so nothing of the stopped attempt is ever read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import films, genres
from reelhouse.operators import ratings as rt
from reelhouse.plans.enrichment import next_run, run_enrichment
from reelhouse.sources.erasure import without_erased
from reelhouse.sources.lookup_log import LookupLog
from reelhouse.sources.warehouse import LOAD_ORDER, Warehouse

def build_tables(catalogue: DataFrame, ratings: DataFrame, cache: DataFrame) -> dict[str, Callable]:
    """The four warehouse tables from the catalogue, the ratings and the lookup log, as ``Warehouse.load`` takes them.

    The bridge maps tokens to ids through the genres table as written, so the
    two agree by construction and genres are numbered once.
    """
    tokens = genres.explode_genres(catalogue)
    built = {
        "genres": lambda written: genres.genre_dimension(tokens),
        "movies": lambda written: films.enriched_movies(catalogue, films.first_success_per_film(cache)),
        "movie_genres": lambda written: genres.movie_genres_bridge(tokens, written("genres")),
        "ratings": lambda written: rt.conform_ratings(ratings),
    }
    return {name: built[name] for name in LOAD_ORDER}


def full_refresh(
    catalogue: DataFrame,
    ratings: DataFrame,
    log: LookupLog,
    provider,
    warehouse: Warehouse,
    budget: int = schemas.DEFAULT_BUDGET,
    on_progress: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run (or finish) one load and return the films table.

    ``on_progress`` is called with ``"lookup_log"`` once this load's run is in
    the lookup log, then with each table name once that table is written.
    Raters who have been erased from the warehouse stay out of it.
    """
    started = warehouse.open_load()
    if started is not None:
        load_no, run_id, budget = started["load_no"], started["run_id"], started["budget"]
        if not log.has_run(run_id):
            run_enrichment(catalogue, log, provider, budget, run_id=run_id)
    else:
        position = next_run(log.read())
        load_no, run_id = warehouse.next_load(), position[0]
        warehouse.record(load_no, "started", run_id, budget)
        run_enrichment(catalogue, log, provider, budget, run_id=run_id, position=position)
    if on_progress is not None:
        on_progress("lookup_log")
    warehouse.ensure_tables()
    ratings = without_erased(warehouse, ratings)
    warehouse.load(build_tables(catalogue, ratings, log.read()), load_no, on_progress)
    return warehouse.table("movies")


def warehouse_row_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.row_counts().select("table_name", F.col("row_count").cast("long"))
