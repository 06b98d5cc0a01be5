"""DuckDB SQL stating what each job returns, used to test the Spark plans.

Each constant is one statement over tables named like the raw inputs
(``friend_lines``, ``profile_lines``, ``pair_requests``, ``target_lists``).
The SQL is written independently of the Spark plans: co-friend pairs are a
raw self-join over list positions with ``NOT EXISTS`` for existing friends,
where the Spark side counts multiplicities and anti-joins.
"""

from __future__ import annotations


def _id(expr: str) -> str:
    """A trimmed decimal 64-bit integer, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({expr}) AS BIGINT) END"
    )


def _split(expr: str, sep: str) -> str:
    """Split dropping trailing empty fields; empty text gives an empty list."""
    stripped = f"regexp_replace({expr}, '{sep}+$', '')"
    sep_value = "chr(9)" if sep == "\\t" else f"'{sep}'"
    return f"CASE WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, {sep_value}) END"


_ADJ = f"""
adj_split AS (
  SELECT line_id, file_name, line,
         {_split("regexp_replace(line, '\\r$', '')", "\\t")} AS fields
  FROM friend_lines),
adj_parsed AS (
  SELECT line_id, file_name, line, len(fields) AS n_fields,
         {_id("fields[1]")} AS user_id,
         list_transform({_split("fields[2]", ",")}, lambda t: {_id("t")}) AS friends
  FROM adj_split),
adj_classified AS (
  SELECT *, CASE WHEN n_fields < 2 THEN NULL
                 WHEN user_id IS NULL THEN 'bad_user'
                 WHEN list_contains(list_transform(friends, lambda x: x IS NULL), true) THEN 'bad_friend'
            END AS reason
  FROM adj_parsed),
adjacency AS (
  SELECT line_id, file_name, user_id, friends FROM adj_classified WHERE n_fields = 2 AND reason IS NULL),
lenient AS (
  SELECT line_id, user_id, friends FROM adj_classified WHERE n_fields >= 2 AND reason IS NULL),
edges AS (
  SELECT line_id, UNNEST(range(1, len(friends) + 1)) AS position, user_id, UNNEST(friends) AS friend_id
  FROM adjacency),
lenient_edges AS (
  SELECT line_id, UNNEST(range(1, len(friends) + 1)) AS position, user_id, UNNEST(friends) AS friend_id
  FROM lenient)"""

_PROF = f"""
prof_split AS (
  SELECT line_id, file_name, file_modified_at, line, {_split("line", ",")} AS f FROM profile_lines),
prof_classified AS (
  SELECT line_id, file_name, file_modified_at, line, len(f) AS n_fields, {_id("f[1]")} AS user_id,
         f[2] AS name, f[3] AS field_2, f[4] AS street, f[5] AS city, f[6] AS state, f[7] AS zip,
         f[8] AS field_7, f[9] AS field_8, f[10] AS birth_date
  FROM prof_split),
profiles AS (
  SELECT line_id, user_id, name, field_2, street, city, state, zip, field_7, field_8, birth_date
  FROM prof_classified WHERE user_id IS NOT NULL),
date_parts AS (
  SELECT line_id, user_id, {_split("birth_date", "/")} AS p FROM profiles WHERE birth_date IS NOT NULL),
ages AS (
  SELECT line_id, user_id, CAST(2016 - TRY_CAST(trim(p[3]) AS INTEGER) AS INTEGER) AS age
  FROM date_parts
  WHERE len(p) >= 3 AND regexp_full_match(trim(p[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL)"""

_REQ = f"""
requests AS (
  SELECT request_id, {_id("user_a")} AS user_a, {_id("user_b")} AS user_b FROM pair_requests),
valid_requests AS (SELECT * FROM requests WHERE user_a IS NOT NULL AND user_b IS NOT NULL),
target_tokens AS (SELECT list_id, UNNEST(string_split(targets, ',')) AS tok FROM target_lists),
target_rows AS (SELECT DISTINCT list_id, {_id("tok")} AS user_id FROM target_tokens WHERE {_id("tok")} IS NOT NULL),
targets AS (SELECT DISTINCT user_id FROM target_rows)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_PAIRS = """
raw_pairs AS (
  SELECT a.user_id AS via_id, a.friend_id AS user_id, b.friend_id AS candidate_id
  FROM edges a JOIN edges b
    ON a.user_id = b.user_id AND (a.line_id <> b.line_id OR a.position <> b.position)
   AND a.friend_id <> b.friend_id),
pair_counts AS (
  SELECT user_id, candidate_id, count(*) AS n FROM raw_pairs GROUP BY user_id, candidate_id),
scores AS (
  SELECT user_id, candidate_id, n AS mutual_count FROM pair_counts c
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = c.user_id AND e.friend_id = c.candidate_id)),
recs AS (
  SELECT user_id, list(candidate_id ORDER BY mutual_count DESC, candidate_id) AS recommendations
  FROM scores GROUP BY user_id)"""

_LINE_PAIRS = """
line_pairs AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id
  FROM lenient_edges a JOIN lenient_edges b
    ON a.line_id = b.line_id AND a.position < b.position AND a.friend_id <> b.friend_id
  UNION ALL
  SELECT b.friend_id, a.friend_id
  FROM lenient_edges a JOIN lenient_edges b
    ON a.line_id = b.line_id AND a.position < b.position AND a.friend_id <> b.friend_id),
line_scores AS (
  SELECT user_id, candidate_id, count(*) AS n FROM line_pairs p
  WHERE NOT EXISTS (SELECT 1 FROM lenient_edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)
  GROUP BY user_id, candidate_id),
keep_users AS (
  SELECT user_id FROM lenient WHERE len(friends) > 0
  UNION SELECT friend_id FROM lenient_edges e WHERE (SELECT len(friends) FROM lenient l WHERE l.line_id = e.line_id) >= 2),
keep_empty AS (
  SELECT u.user_id,
         coalesce(list(s.candidate_id ORDER BY s.n DESC, s.candidate_id) FILTER (WHERE s.candidate_id IS NOT NULL), []::BIGINT[]) AS recommendations
  FROM keep_users u LEFT JOIN line_scores s ON s.user_id = u.user_id GROUP BY u.user_id)"""

_CANDIDATES = """
target_in_line AS (
  SELECT DISTINCT e.line_id, e.user_id AS via_id, e.friend_id AS target FROM lenient_edges e
  WHERE e.friend_id IN (SELECT user_id FROM targets)),
raw_target_pairs AS (
  SELECT t.line_id, t.via_id, t.target AS user_id, e.friend_id AS candidate_id
  FROM target_in_line t JOIN lenient_edges e ON e.line_id = t.line_id AND e.friend_id <> t.target),
cand_users AS (
  SELECT user_id FROM lenient WHERE len(friends) > 0 AND user_id IN (SELECT user_id FROM targets)
  UNION SELECT user_id FROM raw_target_pairs),
cand_kept AS (
  SELECT DISTINCT user_id, candidate_id FROM raw_target_pairs p
  WHERE NOT EXISTS (SELECT 1 FROM lenient_edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)),
candidates AS (
  SELECT u.user_id,
         coalesce(list(k.candidate_id ORDER BY k.candidate_id) FILTER (WHERE k.candidate_id IS NOT NULL), []::BIGINT[]) AS candidates
  FROM cand_users u LEFT JOIN cand_kept k ON k.user_id = u.user_id GROUP BY u.user_id)"""

_MUTUAL = """
friend_sets AS (SELECT DISTINCT user_id, friend_id FROM edges),
mutual_rows AS (
  SELECT r.request_id, a.friend_id FROM valid_requests r
  JOIN friend_sets a ON a.user_id = r.user_a
  JOIN friend_sets b ON b.user_id = r.user_b AND b.friend_id = a.friend_id),
mutual_lists AS (
  SELECT r.request_id, r.user_a, r.user_b,
         coalesce(list(m.friend_id ORDER BY m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL), []::BIGINT[]) AS mutual_friends
  FROM valid_requests r LEFT JOIN mutual_rows m ON m.request_id = r.request_id
  GROUP BY r.request_id, r.user_a, r.user_b),
mutual_profiles AS (
  SELECT m.request_id, m.friend_id, p.name, p.zip FROM mutual_rows m JOIN profiles p ON p.user_id = m.friend_id),
details AS (
  SELECT r.request_id, r.user_a, r.user_b,
         coalesce(list({'friend_id': p.friend_id, 'name': p.name, 'zip': p.zip}
                       ORDER BY p.friend_id, p.name NULLS FIRST, p.zip NULLS FIRST)
                  FILTER (WHERE p.friend_id IS NOT NULL), []) AS details,
         count(p.friend_id) AS n_profiles,
         coalesce(list({'friend_id': p.friend_id, 'zip': p.zip} ORDER BY p.friend_id, p.zip NULLS FIRST)
                  FILTER (WHERE p.friend_id IS NOT NULL), []) AS zips
  FROM valid_requests r LEFT JOIN mutual_profiles p ON p.request_id = r.request_id
  GROUP BY r.request_id, r.user_a, r.user_b)"""

_AVG = """
friend_ages AS (
  SELECT e.user_id, e.friend_id, a.age FROM edges e JOIN ages a ON a.user_id = e.friend_id),
averages AS (
  SELECT user_id, avg(age) AS avg_age, count(*) AS n_ages FROM friend_ages GROUP BY user_id),
int_averages AS (
  SELECT user_id, CAST(sum(age) // count(*) AS BIGINT) AS avg_age, count(*) AS n_ages FROM friend_ages GROUP BY user_id),
top_numeric AS (
  SELECT user_id, avg_age, row_number() OVER (ORDER BY avg_age DESC, user_id) AS position
  FROM averages ORDER BY avg_age DESC, user_id LIMIT 20),
top_int_text AS (
  SELECT user_id, avg_age, row_number() OVER (ORDER BY CAST(avg_age AS VARCHAR) DESC, user_id) AS position
  FROM int_averages ORDER BY CAST(avg_age AS VARCHAR) DESC, user_id LIMIT 20),
top_int_numeric AS (
  SELECT user_id, avg_age FROM int_averages ORDER BY avg_age DESC, user_id LIMIT 20),
top_by_age AS (
  SELECT CAST(row_number() OVER (
           ORDER BY concat_ws(',', coalesce(p.name, ''), coalesce(p.street, ''), coalesce(p.city, ''), coalesce(p.state, '')) DESC,
                    t.avg_age DESC, t.user_id, p.line_id) AS INTEGER) AS position,
         t.user_id, p.name, p.street, p.city, p.state, t.avg_age
  FROM top_numeric t JOIN profiles p ON p.user_id = t.user_id)"""

READ_ADJACENCY_SQL = _with(_ADJ) + "\nSELECT line_id, user_id, friends FROM adjacency"
READ_ADJACENCY_LENIENT_SQL = _with(_ADJ) + "\nSELECT line_id, user_id, friends FROM lenient"
READ_ADJACENCY_STRING_IDS_SQL = (
    _with(_ADJ)
    + f"""
SELECT line_id, fields[1] AS user_id, {_split("fields[2]", ",")} AS friends
FROM adj_split WHERE len(fields) = 2"""
)
ADJACENCY_LINE_QUARANTINE_SQL = _with(_ADJ) + "\nSELECT line_id, file_name, line, reason FROM adj_classified WHERE reason IS NOT NULL"
READ_PROFILES_SQL = _with(_PROF) + "\nSELECT * FROM profiles"
PROFILE_LINE_QUARANTINE_SQL = _with(_PROF) + "\nSELECT line_id, file_name, line FROM prof_classified WHERE user_id IS NULL"
PARSE_PAIR_REQUESTS_SQL = (
    _with(_REQ) + "\nSELECT request_id, user_a, user_b, user_a IS NOT NULL AND user_b IS NOT NULL AS valid FROM requests"
)
PAIR_REQUEST_QUARANTINE_SQL = (
    _with(_REQ)
    + """
SELECT p.* FROM pair_requests p JOIN requests r USING (request_id)
WHERE r.user_a IS NULL OR r.user_b IS NULL"""
)
PARSE_TARGET_LISTS_SQL = _with(_REQ) + "\nSELECT list_id, user_id FROM target_rows"
LOAD_VALIDATION_SUMMARY_SQL = (
    _with(_ADJ, _PROF)
    + """
SELECT source, file_name, lines, accepted, quarantined, lines - accepted - quarantined AS skipped FROM (
  SELECT 'friends' AS source, file_name, count(*) AS lines,
         count(*) FILTER (WHERE n_fields = 2 AND reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
  FROM adj_classified GROUP BY file_name
  UNION ALL
  SELECT 'users', file_name, count(*), count(user_id), count(*) - count(user_id)
  FROM prof_classified GROUP BY file_name)"""
)

FRIEND_EDGES_SQL = _with(_ADJ) + "\nSELECT line_id, CAST(position AS INTEGER) AS position, user_id, friend_id FROM edges"
FRIENDS_OF_SQL = (
    _with(_ADJ, _REQ)
    + """
SELECT user_id, friend_id, count(*) AS entries FROM edges
WHERE user_id IN (SELECT user_a FROM valid_requests UNION SELECT user_b FROM valid_requests)
GROUP BY user_id, friend_id"""
)
CO_FRIEND_PAIR_COUNTS_SQL = _with(_ADJ, _PAIRS) + "\nSELECT user_id, candidate_id, n FROM pair_counts"
MUTUAL_FRIEND_SCORES_SQL = _with(_ADJ, _PAIRS) + "\nSELECT user_id, candidate_id, mutual_count FROM scores"
RECOMMEND_FRIENDS_SQL = _with(_ADJ, _PAIRS) + "\nSELECT user_id, recommendations FROM recs"
WRITE_RECOMMENDATIONS_SQL = (
    _with(_ADJ, _PAIRS)
    + "\nSELECT CAST(user_id AS VARCHAR) || chr(9) || array_to_string(list_transform(recommendations, lambda x: CAST(x AS VARCHAR)), ',') AS line FROM recs"
)
RECOMMEND_FRIENDS_TOP10_SQL = _with(_ADJ, _PAIRS) + "\nSELECT user_id, recommendations[1:10] AS recommendations FROM recs"
RECOMMEND_FOR_TARGETS_SQL = (
    _with(_ADJ, _REQ, _PAIRS) + "\nSELECT user_id, recommendations FROM recs WHERE user_id IN (SELECT user_id FROM targets)"
)
RECOMMENDATION_REASONS_SQL = (
    _with(_ADJ, _REQ)
    + """,
target_raw AS (
  SELECT a.user_id AS via_id, a.friend_id AS user_id, b.friend_id AS candidate_id
  FROM edges a JOIN edges b
    ON a.user_id = b.user_id AND (a.line_id <> b.line_id OR a.position <> b.position)
   AND a.friend_id <> b.friend_id
  WHERE a.friend_id IN (SELECT user_id FROM targets))
SELECT user_id, candidate_id, count(*) AS mutual_count, list(DISTINCT via_id ORDER BY via_id) AS via_ids
FROM target_raw p
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = p.user_id AND e.friend_id = p.candidate_id)
GROUP BY user_id, candidate_id"""
)
RECOMMEND_FRIENDS_KEEP_EMPTY_SQL = _with(_ADJ, _LINE_PAIRS) + "\nSELECT user_id, recommendations FROM keep_empty"
RECOMMEND_FRIENDS_KEEP_EMPTY_TEXT_SQL = (
    _with(_ADJ, _LINE_PAIRS)
    + "\nSELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(list_transform(recommendations, lambda x: CAST(x AS VARCHAR)), ', ') AS line FROM keep_empty"
)
CANDIDATES_FOR_USERS_SQL = _with(_ADJ, _REQ, _CANDIDATES) + "\nSELECT user_id, candidates FROM candidates"
CANDIDATES_FOR_USERS_TEXT_SQL = (
    _with(_ADJ, _REQ, _CANDIDATES)
    + "\nSELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(list_transform(candidates, lambda x: CAST(x AS VARCHAR)), ',') AS line FROM candidates"
)
TARGET_PAIRS_SQL = _with(_ADJ, _REQ, _CANDIDATES) + "\nSELECT line_id, via_id, user_id, candidate_id FROM raw_target_pairs"

MUTUAL_FRIENDS_REPORT_SQL = _with(_ADJ, _REQ, _MUTUAL) + "\nSELECT request_id, user_a, user_b, mutual_friends FROM mutual_lists"
MUTUAL_FRIENDS_REPORT_TEXT_SQL = (
    _with(_ADJ, _REQ, _MUTUAL)
    + """
SELECT request_id, CAST(user_a AS VARCHAR) || ' ' || CAST(user_b AS VARCHAR) || ' [' ||
       array_to_string(list_transform(mutual_friends, lambda x: CAST(x AS VARCHAR)), ',') || ']' AS line
FROM mutual_lists"""
)
MUTUAL_FRIEND_DETAILS_SQL = _with(_ADJ, _PROF, _REQ, _MUTUAL) + "\nSELECT request_id, user_a, user_b, details FROM details"
MUTUAL_FRIEND_DETAILS_TEXT_SQL = (
    _with(_ADJ, _PROF, _REQ, _MUTUAL)
    + """
SELECT request_id, CAST(user_a AS VARCHAR) || ' ' || CAST(user_b AS VARCHAR) || ' [' ||
       array_to_string(list_transform(details, lambda d: coalesce(d.name, '') || ':' || coalesce(d.zip, '')), ',') || ']' AS line
FROM details"""
)
MUTUAL_FRIEND_ZIPS_FOR_PAIRS_SQL = (
    _with(_ADJ, _PROF, _REQ, _MUTUAL) + "\nSELECT request_id, user_a, user_b, n_profiles, zips FROM details"
)

_FIXED_PAIR = """
fixed AS (
  SELECT friend_id FROM (SELECT DISTINCT user_id, friend_id FROM edges WHERE user_id IN (0, 1))
  GROUP BY friend_id HAVING count(*) = 2),
fixed_rows AS (SELECT p.user_id AS friend_id, p.zip FROM profiles p WHERE p.user_id IN (SELECT friend_id FROM fixed)),
fixed_zips AS (
  SELECT CAST(0 AS BIGINT) AS user_a, CAST(1 AS BIGINT) AS user_b, count(*) AS n_profiles,
         coalesce(list({'friend_id': friend_id, 'zip': zip} ORDER BY friend_id, zip NULLS FIRST), []) AS zips
  FROM fixed_rows)"""
MUTUAL_FRIEND_ZIPS_SQL = _with(_ADJ, _PROF, _FIXED_PAIR) + "\nSELECT user_a, user_b, n_profiles, zips FROM fixed_zips"
MUTUAL_FRIEND_ZIPS_TEXT_SQL = (
    _with(_ADJ, _PROF, _FIXED_PAIR)
    + """
SELECT 1 AS line_no, CAST(n_profiles AS VARCHAR) AS line FROM fixed_zips
UNION ALL
SELECT 2, '0, 1: ' || array_to_string(list_transform(zips, lambda z: '(' || CAST(z.friend_id AS VARCHAR) || ',' || coalesce(z.zip, '') || ')'), '')
FROM fixed_zips"""
)
MUTUAL_FRIENDS_REPORT_STRING_IDS_SQL = (
    _with(_ADJ)
    + f""",
str_adj AS (SELECT fields[1] AS user_id, {_split("fields[2]", ",")} AS friends FROM adj_split WHERE len(fields) = 2),
str_sets AS (SELECT DISTINCT user_id, UNNEST(friends) AS friend_id FROM str_adj),
str_rows AS (
  SELECT r.request_id, a.friend_id FROM pair_requests r
  JOIN str_sets a ON a.user_id = r.user_a JOIN str_sets b ON b.user_id = r.user_b AND b.friend_id = a.friend_id)
SELECT r.request_id, r.user_a, r.user_b,
       coalesce(list(m.friend_id ORDER BY m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL), []::VARCHAR[]) AS mutual_friends
FROM pair_requests r LEFT JOIN str_rows m ON m.request_id = r.request_id
GROUP BY r.request_id, r.user_a, r.user_b"""
)
MUTUAL_FRIENDS_OF_FRIEND_PAIRS_SQL = (
    _with(_ADJ)
    + """,
sets AS (SELECT DISTINCT user_id, friend_id FROM edges),
edge_pairs AS (SELECT user_id, friend_id FROM sets WHERE user_id <> friend_id),
shared AS (
  SELECT p.user_id, p.friend_id, a.friend_id AS mutual_id FROM edge_pairs p
  JOIN sets a ON a.user_id = p.user_id JOIN sets b ON b.user_id = p.friend_id AND b.friend_id = a.friend_id)
SELECT p.user_id, p.friend_id,
       coalesce(list(s.mutual_id ORDER BY s.mutual_id) FILTER (WHERE s.mutual_id IS NOT NULL), []::BIGINT[]) AS mutual_friends,
       count(s.mutual_id) AS mutual_count
FROM edge_pairs p LEFT JOIN shared s ON s.user_id = p.user_id AND s.friend_id = p.friend_id
GROUP BY p.user_id, p.friend_id"""
)

PROFILE_AGES_SQL = _with(_PROF) + "\nSELECT line_id, user_id, age FROM ages"
MALFORMED_BIRTH_DATES_SQL = (
    _with(_PROF)
    + """
SELECT line_id, user_id, birth_date FROM profiles
WHERE birth_date IS NULL OR len(string_split(regexp_replace(birth_date, '/+$', ''), '/')) <> 3"""
)
PROFILES_FOR_TARGETS_SQL = _with(_PROF, _REQ) + "\nSELECT * FROM profiles WHERE user_id IN (SELECT user_id FROM targets)"
DUPLICATE_PROFILES_SQL = (
    _with(_PROF)
    + """
SELECT user_id, count(*) AS n_rows, count(DISTINCT line) AS n_variants
FROM prof_classified WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2"""
)
INCOMPLETE_PROFILES_SQL = (
    _with(_PROF) + "\nSELECT line_id, user_id, CAST(n_fields AS INTEGER) AS n_fields FROM prof_classified WHERE user_id IS NOT NULL AND birth_date IS NULL"
)
LATEST_PROFILES_SQL = (
    _with(_PROF)
    + """
SELECT user_id, line_id, name, field_2, street, city, state, zip, field_7, field_8, birth_date FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_modified_at DESC, line_id DESC) AS rn
  FROM prof_classified WHERE user_id IS NOT NULL) WHERE rn = 1"""
)
FRIEND_AGES_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT user_id, friend_id, age FROM friend_ages"
AVG_FRIEND_AGE_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT user_id, avg_age, n_ages FROM averages"
AVG_FRIEND_AGE_INT_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT user_id, avg_age, n_ages FROM int_averages"
TOP_K_NUMERIC_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT CAST(position AS INTEGER) AS position, user_id, avg_age FROM top_numeric"
TOP_K_TEXT_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT CAST(position AS INTEGER) AS position, user_id, avg_age FROM top_int_text"
TOP_BY_FRIEND_AGE_SQL = _with(_ADJ, _PROF, _AVG) + "\nSELECT * FROM top_by_age"
TOP_BY_FRIEND_AGE_TEXT_SQL = (
    _with(_ADJ, _PROF, _AVG)
    + """
SELECT position, translate(' ' || concat_ws(',', coalesce(name, ''), coalesce(street, ''), coalesce(city, ''),
       coalesce(state, ''), CAST(CAST(avg_age AS FLOAT) AS VARCHAR)) || ' ', '()', '  ') AS line
FROM top_by_age"""
)
TOP_BY_FRIEND_AGE_INT_SQL = (
    _with(_ADJ, _PROF, _AVG)
    + "\nSELECT p.user_id, p.street, p.city, p.state, t.avg_age FROM top_int_text t JOIN profiles p ON p.user_id = t.user_id"
)
TOP_BY_FRIEND_AGE_INT_NUMERIC_SQL = (
    _with(_ADJ, _PROF, _AVG)
    + "\nSELECT p.user_id, p.street, p.city, p.state, t.avg_age FROM top_int_numeric t JOIN profiles p ON p.user_id = t.user_id"
)
TOP_BY_FRIEND_AGE_INT_TEXT_SQL = (
    _with(_ADJ, _PROF, _AVG)
    + """
SELECT concat_ws(', ', CAST(p.user_id AS VARCHAR), coalesce(p.street, ''), coalesce(p.city, ''), coalesce(p.state, ''),
                 CAST(t.avg_age AS VARCHAR)) AS line
FROM top_int_text t JOIN profiles p ON p.user_id = t.user_id"""
)

USER_DEGREES_SQL = (
    _with(_ADJ)
    + """,
ids AS (SELECT user_id AS id FROM adjacency UNION SELECT friend_id FROM edges),
owned AS (SELECT user_id, count(*) AS lines, sum(len(friends)) AS entries FROM adjacency GROUP BY user_id),
dist AS (SELECT user_id, count(DISTINCT friend_id) AS distinct_friends FROM edges GROUP BY user_id),
listed AS (SELECT friend_id, count(*) AS listed FROM edges WHERE friend_id <> user_id GROUP BY friend_id)
SELECT i.id AS user_id, coalesce(o.lines, 0) AS lines, CAST(coalesce(o.entries, 0) AS BIGINT) AS entries,
       coalesce(d.distinct_friends, 0) AS distinct_friends, coalesce(l.listed, 0) AS listed,
       CAST(coalesce(o.entries, 0) * (coalesce(o.entries, 0) - 1) AS BIGINT) AS pair_volume
FROM ids i LEFT JOIN owned o ON o.user_id = i.id LEFT JOIN dist d ON d.user_id = i.id
LEFT JOIN listed l ON l.friend_id = i.id"""
)
LISTED_BY_SQL = (
    _with(_ADJ)
    + """
SELECT friend_id AS user_id, list(DISTINCT user_id ORDER BY user_id) AS owners, count(*) AS entries
FROM edges WHERE user_id <> friend_id GROUP BY friend_id"""
)
ASYMMETRIC_EDGES_SQL = (
    _with(_ADJ)
    + """
SELECT DISTINCT user_id, friend_id FROM edges e WHERE user_id <> friend_id
AND NOT EXISTS (SELECT 1 FROM edges b WHERE b.user_id = e.friend_id AND b.friend_id = e.user_id)"""
)
DIRTY_LIST_ENTRIES_SQL = (
    _with(_ADJ)
    + """
SELECT line_id, friend_id, user_id, CASE WHEN friend_id = user_id THEN 'self' ELSE 'repeat' END AS kind,
       count(*) AS occurrences
FROM edges GROUP BY line_id, user_id, friend_id HAVING friend_id = user_id OR count(*) > 1"""
)
USERS_ON_SEVERAL_LINES_SQL = (
    _with(_ADJ)
    + """
SELECT user_id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       count(*) - count(DISTINCT array_to_string(list_transform(friends, lambda x: CAST(x AS VARCHAR)), ',')) AS identical_lines
FROM adjacency GROUP BY user_id HAVING count(*) >= 2"""
)
DANGLING_FRIEND_IDS_SQL = (
    _with(_ADJ, _PROF)
    + """
SELECT friend_id, count(*) AS entries FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM profiles) AND friend_id NOT IN (SELECT user_id FROM adjacency)
GROUP BY friend_id"""
)
LISTED_BY_ROWS_SQL = (
    _with(_ADJ)
    + """
SELECT friend_id AS user_id, user_id AS owner_id, count(*) AS entries FROM edges WHERE user_id <> friend_id GROUP BY ALL"""
)
RECOMMENDATION_ROWS_SQL = (
    _with(_ADJ, _PAIRS)
    + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank, candidate_id, mutual_count
FROM scores"""
)
NETWORK_GROWTH_SQL = (
    _with(_ADJ)
    + """,
dated AS (
  SELECT a.*, CAST(date_trunc('month', l.file_modified_at) AS DATE) AS month FROM adjacency a JOIN friend_lines l USING (line_id)),
ids AS (SELECT user_id AS id, month FROM dated UNION ALL SELECT UNNEST(friends), month FROM dated),
users AS (SELECT id, min(month) AS month FROM ids GROUP BY id),
links AS (
  SELECT user_id AS a, friend_id AS b, min(month) AS month
  FROM (SELECT user_id, UNNEST(friends) AS friend_id, month FROM dated) WHERE user_id <> friend_id GROUP BY ALL),
mutual AS (
  SELECT greatest(x.month, y.month) AS month FROM links x JOIN links y ON x.a = y.b AND x.b = y.a AND x.a < x.b),
months AS (
  SELECT CAST(UNNEST(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
counts AS (
  SELECT m.month, (SELECT count(*) FROM users u WHERE u.month = m.month) AS u,
         (SELECT count(*) FROM links l WHERE l.month = m.month) AS f, (SELECT count(*) FROM mutual t WHERE t.month = m.month) AS t
  FROM months m)
SELECT month, u, f, t, CAST(sum(u) OVER w AS BIGINT), CAST(sum(f) OVER w AS BIGINT), CAST(sum(t) OVER w AS BIGINT)
FROM counts WINDOW w AS (ORDER BY month)"""
)
FORGET_USERS_SQL = (
    _with(_ADJ, _REQ)
    + """
SELECT line_id, user_id, list_filter(friends, lambda f: NOT list_contains(gone, f)) AS friends
FROM adjacency, (SELECT coalesce(list(user_id), []) AS gone FROM targets) WHERE user_id NOT IN (SELECT user_id FROM targets)"""
)
PROFILE_HISTORY_SQL = (
    _with(_PROF)
    + """,
moments AS (
  SELECT user_id, file_modified_at AS moment, arg_max(struct_pack(name, field_2, street, city, state, zip, field_7, field_8, birth_date), line_id) AS p
  FROM prof_classified WHERE user_id IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(moment) OVER w IS NULL OR p IS DISTINCT FROM lag(p) OVER w AS changed FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY moment))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER w AS valid_to, UNNEST(p)
FROM changes WHERE changed WINDOW w AS (PARTITION BY user_id ORDER BY moment)"""
)


def all_reference_sql() -> dict[str, str]:
    """Query name to its DuckDB statement."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
