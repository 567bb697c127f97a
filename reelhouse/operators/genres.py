"""Genre normalisation: tokens, the genres dimension and the film-genre bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.schemas import GENRE_DELIMITER, NO_GENRES


def explode_genres(
    catalogue: DataFrame,
    delimiter: str = GENRE_DELIMITER,
    sentinel: str = NO_GENRES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per kept genre token of every catalogue line.

    The list splits on the literal delimiter; empty tokens and the sentinel
    are dropped, and ``token_position`` is the 1-based place among all
    tokens of the split.  Tokens are kept exactly as written.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    listed = catalogue.filter(F.col("genres").isNotNull() & (F.col("genres") != sentinel))
    tokens = listed.select(
        "src_order", "movieId", *carry, F.posexplode(F.split("genres", pattern, -1)).alias("pos", "genre_name")
    )
    return tokens.filter((F.col("genre_name") != "") & (F.col("genre_name") != sentinel)).select(
        "src_order", "movieId", (F.col("pos") + 1).cast("int").alias("token_position"), "genre_name", *carry
    )


def genre_links(tokens: DataFrame) -> DataFrame:
    """Film id and genre name per kept token, the shape the genre reports join on."""
    return tokens.select(F.col("movieId").alias("movie_id"), "genre_name")


def genre_dimension(tokens: DataFrame) -> DataFrame:
    """Every distinct genre name, numbered 1..n in binary (code-point) order.

    Tokens are reduced to the distinct names before these are ordered in one
    task; a catalogue has some dozens of them, however many films it lists.
    """
    names = tokens.select("genre_name").distinct()
    return names.select(F.row_number().over(Window.orderBy("genre_name")).alias("genre_id"), "genre_name")


def movie_genres_bridge(tokens: DataFrame, genres: DataFrame) -> DataFrame:
    """One bridge row per kept token; repeated tokens and lines stay repeated.

    The genres dimension is usually tiny; adaptive execution broadcasts it
    once its measured size is under the broadcast threshold.
    """
    return tokens.join(genres, "genre_name").select(
        F.col("movieId").alias("movie_id"), "genre_id"
    )
