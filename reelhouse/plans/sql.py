"""Reusable SQL text for reference queries over the four inputs.

The reference queries are plain SQL over views named ``movie_catalog``,
``user_ratings``, ``lookup_cache`` and ``lookup_responses``; they state what
each job returns without any Spark-specific construct, so another SQL engine
can check the jobs.  These fragments are the common table expressions they
share.
"""

# Release year of a catalogue title: four ASCII digits in brackets at the very
# end, optionally followed by one line feed.
YEAR_DIGITS = r"regexp_extract({t}, '\(([0-9]{{4}})\)\n?$', 1)"
YEAR = "(CASE WHEN " + YEAR_DIGITS + " <> '' THEN CAST(" + YEAR_DIGITS + " AS INTEGER) END)"


def year(title: str) -> str:
    return YEAR.format(t=title)


def year_digits(title: str) -> str:
    return YEAR_DIGITS.format(t=title)


FIRST_SUCCESS = """first_success AS (
    SELECT * FROM lookup_cache WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY run_id, src_order) = 1
)"""

MOVIES = f"""movies AS (
    SELECT c.movieId AS movie_id, c.title, {year('c.title')} AS release_year,
           nullif(f.imdb_id, 'N/A') AS imdb_id, nullif(f.director, 'N/A') AS director,
           nullif(f.plot, 'N/A') AS plot, nullif(f.box_office, 'N/A') AS box_office,
           nullif(f.poster_url, 'N/A') AS poster_url, nullif(f.runtime_minutes, 'N/A') AS runtime_minutes,
           f.metascore, f.imdb_rating
    FROM movie_catalog c JOIN first_success f ON c.movieId = f.movieId
)"""

RATINGS = """ratings AS (
    SELECT userId AS user_id, movieId AS movie_id, rating, timestamp FROM user_ratings
)"""

TOKENS = f"""tokens AS (
    SELECT src_order, movieId, token_position, genre_name, release_year FROM (
        SELECT src_order, movieId, {year('title')} AS release_year,
               unnest(range(1, len(string_split(genres, '|')) + 1)) AS token_position,
               unnest(string_split(genres, '|')) AS genre_name
        FROM movie_catalog
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
    ) WHERE genre_name <> '' AND genre_name <> '(no genres listed)'
)"""

GENRES = """genres AS (
    SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS genre_id, genre_name
    FROM (SELECT DISTINCT genre_name FROM tokens)
)"""

BRIDGE = """movie_genres AS (
    SELECT t.movieId AS movie_id, g.genre_id FROM tokens t JOIN genres g ON t.genre_name = g.genre_name
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Unicode white space (the White_Space property), as the lookup key trims it.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def lookup_title(title: str) -> str:
    """The title without its final bracketed year and the white space around it, outer white space trimmed."""
    no_year = f"regexp_replace({title}, '{WHITE_SPACE}*\\([0-9]{{4}}\\){WHITE_SPACE}*$', '')"
    return f"regexp_replace({no_year}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def cleaned_title(title: str) -> str:
    """The title with every ' (YEAR)' of its own non-zero release year removed."""
    return (f"CASE WHEN {year(title)} IS NOT NULL AND {year(title)} <> 0 "
            f"THEN replace({title}, ' (' || {year_digits(title)} || ')', '') ELSE {title} END")


def member(body: str, name: str) -> str:
    """A member of a provider answer as decoded text, only when the body is a JSON object."""
    return (f"(CASE WHEN json_valid({body}) AND json_type({body}) = 'OBJECT' "
            f"THEN json_extract_string({body}, '$.{name}') END)")


def accepted(status: str, body: str) -> str:
    return f"coalesce({status} = 200 AND {member(body, 'Response')} = 'True', false)"


def payload(status: str, body: str) -> str:
    """The eight typed payload columns of an answer, null unless it is accepted."""
    ok = accepted(status, body)

    def text(name: str) -> str:
        return f"CASE WHEN {ok} THEN nullif({member(body, name)}, 'N/A') END"

    meta, rating = member(body, "Metascore"), member(body, "imdbRating")
    return ",\n       ".join([
        f"{text('imdbID')} AS imdb_id",
        f"{text('Director')} AS director",
        f"{text('Plot')} AS plot",
        f"{text('BoxOffice')} AS box_office",
        f"{text('Poster')} AS poster_url",
        f"{text('Runtime')} AS runtime_minutes",
        f"CASE WHEN {ok} AND regexp_full_match({meta}, '[0-9]+') THEN TRY_CAST({meta} AS INTEGER) END AS metascore",
        f"CASE WHEN {ok} AND regexp_full_match({rating}, '[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST({rating} AS DOUBLE) END AS imdb_rating",
    ])


def run_ctes(budget: int = 1000) -> list[str]:
    """One enrichment run answered from the response table: the batch and the rows it appends."""
    return [
        f"""pending AS (
    SELECT src_order, movieId, title, {year('title')} AS release_year FROM movie_catalog
    WHERE {year('title')} IS NOT NULL AND movieId NOT IN (SELECT movieId FROM lookup_cache)
)""",
        f"""batch AS (
    SELECT * FROM (SELECT row_number() OVER (ORDER BY src_order) AS batch_position, * FROM pending)
    WHERE batch_position <= {budget}
)""",
        f"""answered AS (
    SELECT b.*, r.http_status, r.body FROM batch b
    LEFT JOIN lookup_responses r ON r.lookup_title = {lookup_title('b.title')} AND r.lookup_year = b.release_year
)""",
        f"""new_rows AS (
    SELECT movieId, {cleaned_title('title')} AS title, release_year,
           CASE WHEN {accepted('http_status', 'body')} THEN 'success' ELSE 'failed' END AS status,
           {payload('http_status', 'body')},
           (SELECT coalesce(max(run_id), 0) + 1 FROM lookup_cache) AS run_id,
           (SELECT coalesce(max(src_order) + 1, 0) FROM lookup_cache) + batch_position - 1 AS src_order
    FROM answered
)""",
    ]
