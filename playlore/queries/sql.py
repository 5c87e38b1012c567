"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These are naive implementations of the definitions, with all-pairs self-joins and no pre-aggregation
of plays, used to validate the optimised Spark plans. They are only suitable for small datasets.
"""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, select = parts
    return f"WITH {','.join(ctes)}\n{select}"


CATALOG = """
first_songs AS (
    SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY seq) = 1)"""


def listens(plays_table: str = "plays") -> str:
    """Build the ``complete``, ``listens`` and ``rated_listens`` CTEs from a plays table."""
    return f"""{CATALOG},
complete AS MATERIALIZED (
    SELECT p.seq AS play_seq, m.seq AS label_seq, user_id, song_id, listen_count, title, release,
           artist_name, year, title || ' - ' || artist_name AS song, mood
    FROM {plays_table} p JOIN first_songs s USING (song_id) JOIN moods m USING (title)
    WHERE user_id IS NOT NULL AND listen_count IS NOT NULL AND release IS NOT NULL
      AND artist_name IS NOT NULL AND year IS NOT NULL
      AND label_id IS NOT NULL AND artist IS NOT NULL AND mood IS NOT NULL),
listens AS (SELECT * FROM complete WHERE year != 0),
rated_listens AS ({with_ratings("listens")})"""


def with_ratings(table: str) -> str:
    """Build a SELECT that adds the user total and the three ratings to a listens table."""
    return f"""
    SELECT *, (sum(listen_count) OVER (PARTITION BY user_id))::BIGINT AS sum_listen_count,
           listen_count / nullif(sum(listen_count) OVER (), 0) AS rating1,
           listen_count / nullif(sum(listen_count) OVER () / count(DISTINCT user_id) OVER (), 0)
               AS rating2,
           listen_count / nullif(sum(listen_count) OVER (PARTITION BY user_id), 0) AS rating3
    FROM {table}"""


LISTENS = listens()

RATED_PAIRS = """
pairs AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL)"""


def build_listen_pairs_cte(rating_column: str) -> str:
    """Build the ``pairs`` CTE by averaging a ``rated_listens`` column per user-item pair."""
    return f"""{LISTENS},
pairs AS MATERIALIZED (
    SELECT user_id, song_id AS item_id, avg({rating_column}) AS rating FROM rated_listens
    WHERE {rating_column} IS NOT NULL GROUP BY ALL)"""


IS_HELD_OUT = "md5('42:' || user_id || ':' || item_id)[1] IN ('0', '1', '2', '3')"
FOLD = "(('0x' || md5('43:' || user_id || ':' || item_id)[1:8])::BIGINT % 3)::INTEGER"

TRAIN_ON_ALL_CTE = "\ntrain AS (SELECT * FROM pairs)"
REQUESTED_PAIRS_CTES = f"""{TRAIN_ON_ALL_CTE},
asked AS MATERIALIZED (
    SELECT DISTINCT user_id, item_id FROM requests
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""


def build_holdout_ctes(condition: str = IS_HELD_OUT) -> str:
    """Build CTEs that split ``pairs`` into training (``train``) and test (``asked``) sets."""
    return f"""
train AS MATERIALIZED (SELECT * FROM pairs WHERE NOT ({condition})),
asked AS MATERIALIZED (SELECT * FROM pairs WHERE {condition})"""


def _build_bias_iteration_ctes(iteration: int) -> str:
    return f"""
item_bias_{iteration} AS MATERIALIZED (
    SELECT item_id, sum(rating - global_mean - user_bias) / (10 + count(*)) AS item_bias
    FROM train JOIN user_bias_{iteration - 1} USING (user_id), overall GROUP BY ALL),
user_bias_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(rating - global_mean - item_bias) / (15 + count(*)) AS user_bias
    FROM train JOIN item_bias_{iteration} USING (item_id), overall GROUP BY ALL)"""


# Derives ``overall``, ``users``, ``items`` and ``cells`` (ratings with residuals) from ``train``.
STATISTICS = f"""
overall AS MATERIALIZED (
    SELECT avg(rating) AS global_mean, stddev_pop(rating) AS global_std FROM train),
user_bias_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM train),
{",".join(_build_bias_iteration_ctes(iteration) for iteration in range(1, 11))},
users AS MATERIALIZED (
    SELECT user_id, user_bias, count(*) AS user_count, avg(rating) AS user_mean,
           if(min(rating) = max(rating), min(global_std), stddev_pop(rating)) AS user_std
    FROM train JOIN user_bias_10 USING (user_id), overall GROUP BY ALL),
items AS MATERIALIZED (
    SELECT item_id, item_bias, count(*) AS item_count
    FROM train JOIN item_bias_10 USING (item_id) GROUP BY ALL),
cells AS MATERIALIZED (
    SELECT *, rating - (global_mean + user_bias + item_bias) AS residual
    FROM train JOIN users USING (user_id) JOIN items USING (item_id), overall)"""

# Extends ``STATISTICS`` with ``known``: ``asked`` left joined to the user and item statistics.
KNOWN_BASELINES = f"""{STATISTICS},
known AS MATERIALIZED (
    SELECT *, global_mean + coalesce(user_bias, 0) + coalesce(item_bias, 0) AS baseline,
           user_count IS NULL OR item_count IS NULL AS is_cold
    FROM asked LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id), overall)"""


def build_similarity_ctes(side: str, value_column: str) -> str:
    """Build pairwise user or item cosine ``similarities``, with shrinkage when using residuals."""
    join_key = "item_id" if side == "user" else "user_id"
    shrinkage = (
        "(count(*) - 1) / (count(*) + 99)" if value_column == "residual" else "1"
    )
    return f"""
similarities AS MATERIALIZED (
    SELECT x.{side}_id AS a, y.{side}_id AS b, count(*) AS n_common,
           avg(x.rating - y.rating) AS deviation,
           if(x.{side}_id = y.{side}_id, 1, coalesce({shrinkage} * sum(x.{value_column} * y.{value_column})
               / nullif(sqrt(sum(x.{value_column} ** 2) * sum(y.{value_column} ** 2)), 0), 0)) AS similarity
    FROM cells x JOIN cells y USING ({join_key}) GROUP BY x.{side}_id, y.{side}_id)"""


def neighbours(side: str, value_column: str, vote_expr: str, k: int = 40) -> str:
    """Build the k-NN CTEs.

    ``neighbours`` holds the top ``k`` neighbours of each row of ``asked``. ``pulled`` extends
    ``known`` with the similarity-weighted mean of ``vote_expr`` over those neighbours.
    """
    join_key = "item_id" if side == "user" else "user_id"
    return f"""{KNOWN_BASELINES}, {build_similarity_ctes(side, value_column)},
neighbours AS MATERIALIZED (
    SELECT q.user_id, q.item_id, b AS neighbour_id, similarity, {vote_expr} AS vote,
           row_number() OVER (PARTITION BY q.user_id, q.item_id
                              ORDER BY round(similarity, 9) DESC, b)::INTEGER AS position
    FROM asked q JOIN cells c USING ({join_key})
    JOIN similarities ON a = q.{side}_id AND b = c.{side}_id
    WHERE round(similarity, 9) > 0 QUALIFY position <= {k}),
pulls AS (
    SELECT user_id, item_id, count(*) AS n, sum(similarity * vote) / sum(similarity) AS pull
    FROM neighbours GROUP BY ALL),
pulled AS (
    SELECT *, coalesce(n, 0)::INTEGER AS actual_k
    FROM known LEFT JOIN pulls USING (user_id, item_id))"""


BASELINE_NEIGHBOURS = neighbours("user", "residual", "residual")


def clip_estimate(estimate: str, upper_bound: int = 20) -> str:
    """Build an expression that clips ``estimate`` to ``[0, upper_bound]``."""
    return f"least(greatest({estimate}, 0), {upper_bound})"


# ``tested``: the served model's predictions of held-out ``rating1`` (share of all plays).
LISTEN_TEST_PREDICTIONS = f"""{build_listen_pairs_cte("rating1")}, {build_holdout_ctes()}, {BASELINE_NEIGHBOURS},
tested AS MATERIALIZED (
    SELECT *, {clip_estimate("baseline + coalesce(pull, 0)", 1)} AS prediction FROM pulled)"""

# ``answers``: the served model's prediction for each request.
HELD_OUT_PREDICTIONS = f"""{build_listen_pairs_cte("rating1")},
train AS MATERIALIZED (SELECT * FROM pairs WHERE NOT {IS_HELD_OUT}),
asked AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM requests),
{BASELINE_NEIGHBOURS},
answers AS (
    SELECT DISTINCT request_id, r.user_id, r.item_id,
           {clip_estimate("baseline + coalesce(pull, 0)", 1)} AS prediction,
           actual_k, false AS was_impossible
    FROM requests r JOIN pulled p
      ON r.user_id IS NOT DISTINCT FROM p.user_id AND r.item_id IS NOT DISTINCT FROM p.item_id)"""


def _is_integer(expr: str, sql_type: str) -> str:
    is_number = f"regexp_full_match({expr}, '-?[0-9]+') AND try_cast({expr} AS {sql_type}) IS NOT NULL"
    return f"({expr} = '' OR {is_number})"


def _build_records_cte(
    name: str, fields_query: str, is_valid: str, schema: dict[str, str]
) -> str:
    column_exprs = (
        f"try_cast(if(accepted, nullif(fields[{index}], ''), NULL) AS {sql_type}) AS {column}"
        for index, (column, sql_type) in enumerate(schema.items(), 1)
    )
    return f"""
{name} AS MATERIALIZED (
    SELECT file_name, line_no, accepted, {", ".join(column_exprs)}
    FROM (SELECT *, coalesce(len(fields) = {len(schema)} AND {is_valid}, false) AS accepted
          FROM ({fields_query})))"""


def _split_csv(table: str) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
    return f"""
        SELECT *, if(regexp_full_match(line, '{field_pattern}(?:,{field_pattern})*'),
                     [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(line || ',', '({field_pattern}),', 1)], NULL) AS fields
        FROM {table} WHERE line != '' AND line_no != 1"""


PLAY_RECORDS = _build_records_cte(
    "play_records",
    "SELECT *, string_split(line, chr(9)) AS fields FROM play_lines WHERE line != ''",
    _is_integer("fields[3]", "BIGINT"),
    {"user_id": "TEXT", "song_id": "TEXT", "listen_count": "BIGINT"},
)
SONG_RECORDS = _build_records_cte(
    "song_records",
    _split_csv("song_lines"),
    _is_integer("fields[5]", "INTEGER"),
    {
        "song_id": "TEXT",
        "title": "TEXT",
        "release": "TEXT",
        "artist_name": "TEXT",
        "year": "INT",
    },
)
MOOD_RECORDS = _build_records_cte(
    "mood_records",
    _split_csv("mood_lines"),
    "true",
    {"label_id": "TEXT", "artist": "TEXT", "title": "TEXT", "mood": "TEXT"},
)

# Complete statement, not a CTE: the mean listen count (``played``) per ingested user-item pair.
DELIVERED_COUNTS = build_statement(
    PLAY_RECORDS,
    "delivered AS (SELECT *, line_no AS seq FROM play_records WHERE accepted)",
    listens("delivered"),
    "SELECT user_id, song_id AS item_id, avg(listen_count) AS played FROM listens GROUP BY ALL",
)
