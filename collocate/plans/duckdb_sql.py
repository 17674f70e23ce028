"""The core jobs restated as DuckDB SQL, as an independent check.

Each constant is one query over the input tables registered as views under
their own names (``unigram_records``, ``bigram_records``, ``stop_list_lines``,
``stage_lines``, ``text_files``, ``documents``, ``pair_judgments``).  They
are written from the same rules as the Spark jobs but share no code with
them, so a disagreement points at a parsing or semantics mistake in one of
the two.  The score uses the textbook form ``2 * sum o * ln(o / e)``, which
agrees with the Spark job to about 1e-9 at the counts found in practice.

DuckDB's ``\\s`` lacks the vertical tab, so white space classes are spelled
out; its ``%`` truncates toward zero like Spark's.
"""

from __future__ import annotations

WS = r"[ \t\n\v\f\r]+"
NUM = r"[+-]?[0-9]+"


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _int(expr: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUM}') THEN TRY_CAST({expr} AS {typ}) END"


# Unigram records with their parse outcome (``ok`` or the first failed check).
UNIGRAM_OUTCOMES_CTE = f"""
u_split AS (
  SELECT shard, rec_key, value, corpus, delivered_at,
         string_split_regex(value, '{WS}') AS p
  FROM unigram_records),
u_typed AS (
  SELECT *, CASE WHEN p[-1] = '' THEN len(p) - 1 ELSE len(p) END AS nf,
         p[1] AS word, {_int('p[2]', 'INTEGER')} AS year, {_int('p[3]', 'BIGINT')} AS cnt
  FROM u_split),
u_out AS (
  SELECT shard, rec_key, value, corpus, delivered_at, word, year, cnt,
         CASE WHEN value IS NULL THEN 'null' WHEN nf < 3 THEN 'fields'
              WHEN year IS NULL THEN 'year' WHEN cnt IS NULL THEN 'count' ELSE 'ok' END AS outcome
  FROM u_typed)"""

# Bigram records with their parse outcome.
BIGRAM_OUTCOMES_CTE = f"""
b_split AS (
  SELECT shard, rec_key, value, corpus, delivered_at,
         string_split({_trim('value')}, chr(9)) AS p
  FROM bigram_records),
b_words AS (
  SELECT *, string_split_regex({_trim('p[1]')}, '{WS}') AS ws,
         {_int(_trim('p[2]'), 'INTEGER')} AS year, {_int(_trim('p[3]'), 'BIGINT')} AS cnt
  FROM b_split),
b_out AS (
  SELECT shard, rec_key, value, corpus, delivered_at, ws[1] AS w1, ws[2] AS w2, year, cnt,
         CASE WHEN value IS NULL THEN 'null' WHEN len(p) < 3 THEN 'fields'
              WHEN len(ws) <> 2 THEN 'words' WHEN year IS NULL THEN 'year'
              WHEN cnt IS NULL THEN 'count' ELSE 'ok' END AS outcome
  FROM b_words)"""

STOP_WORDS_CTE = f"""
stop AS (
  SELECT DISTINCT w AS word FROM (SELECT {_trim('line')} AS w FROM stop_list_lines)
  WHERE w <> '' AND NOT starts_with(w, '#'))"""

# Word counts, totals and kept pair counts per corpus and decade.
DECADE_COUNTS_CTE = f"""
{UNIGRAM_OUTCOMES_CTE},
{BIGRAM_OUTCOMES_CTE},
{STOP_WORDS_CTE},
uni AS (SELECT corpus, year - year % 10 AS decade, word, cnt FROM u_out WHERE outcome = 'ok'),
wc AS (SELECT corpus, decade, word, CAST(SUM(cnt) AS BIGINT) AS count FROM uni GROUP BY ALL),
tot AS (SELECT corpus, decade, CAST(SUM(count) AS BIGINT) AS n FROM wc GROUP BY ALL),
bi AS (SELECT corpus, year - year % 10 AS decade, w1, w2, cnt FROM b_out
       WHERE outcome = 'ok' AND w1 NOT IN (SELECT word FROM stop)
         AND w2 NOT IN (SELECT word FROM stop)),
pc AS (SELECT corpus, decade, w1, w2, CAST(SUM(cnt) AS BIGINT) AS c12 FROM bi GROUP BY ALL)"""

_LLR = """
  2 * (CASE WHEN o11 > 0 AND e11 > 0 THEN o11 * ln(o11 / e11) ELSE 0 END
     + CASE WHEN o12 > 0 AND e12 > 0 THEN o12 * ln(o12 / e12) ELSE 0 END
     + CASE WHEN o21 > 0 AND e21 > 0 THEN o21 * ln(o21 / e21) ELSE 0 END
     + CASE WHEN o22 > 0 AND e22 > 0 THEN o22 * ln(o22 / e22) ELSE 0 END) + 0.0"""


def _scored(pairs: str, keys: str) -> str:
    """Cells, drop rule and score over a relation with c12, c1, c2, n."""
    return f"""
cells AS (
  SELECT {keys}, w1, w2, c12, c1, c2, n,
         CAST(c12 AS HUGEINT) AS h11, CAST(c1 AS HUGEINT) - c12 AS h12,
         CAST(c2 AS HUGEINT) - c12 AS h21, CAST(n AS HUGEINT) - c1 - c2 + c12 AS h22
  FROM {pairs}),
expected AS (
  SELECT *, CAST(h11 AS DOUBLE) AS o11, CAST(h12 AS DOUBLE) AS o12,
         CAST(h21 AS DOUBLE) AS o21, CAST(h22 AS DOUBLE) AS o22,
         CASE WHEN n <> 0 THEN CAST(c1 AS DOUBLE) * c2 / n END AS e11,
         CASE WHEN n <> 0 THEN CAST(c1 AS DOUBLE) * (CAST(n AS DOUBLE) - c2) / n END AS e12,
         CASE WHEN n <> 0 THEN (CAST(n AS DOUBLE) - c1) * c2 / n END AS e21,
         CASE WHEN n <> 0 THEN (CAST(n AS DOUBLE) - c1) * (CAST(n AS DOUBLE) - c2) / n END AS e22
  FROM cells WHERE h11 >= 0 AND h12 >= 0 AND h21 >= 0 AND h22 >= 0),
scored AS (
  SELECT {keys}, w1, w2,
         CASE WHEN n = 0 THEN 0.0 ELSE greatest({_LLR}, 0.0) END AS llr,
         c12, c1, c2, n
  FROM expected)"""


SCORE_ALL_PAIRS_SQL = f"""
WITH {DECADE_COUNTS_CTE},
ps AS (
  SELECT pc.corpus, pc.decade, pc.w1, pc.w2, pc.c12, a.count AS c1, b.count AS c2, t.n
  FROM pc
  JOIN wc a ON a.corpus = pc.corpus AND a.decade = pc.decade AND a.word = pc.w1
  JOIN wc b ON b.corpus = pc.corpus AND b.decade = pc.decade AND b.word = pc.w2
  JOIN tot t ON t.corpus = pc.corpus AND t.decade = pc.decade
  WHERE t.n > 0),
{_scored('ps', 'corpus, decade')}
SELECT corpus, CAST(decade AS INTEGER) AS decade, w1, w2, llr, c12, c1, c2, n FROM scored"""

COLLOCATIONS_BY_DECADE_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade
                                    ORDER BY round(llr, 6) DESC, w1, w2) AS INTEGER) AS rank
  FROM ({SCORE_ALL_PAIRS_SQL}))
WHERE rank <= 100"""

UNIGRAM_DECADE_JOB_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE},
uni AS (SELECT corpus, year - year % 10 AS decade, word, cnt FROM u_out WHERE outcome = 'ok')
SELECT corpus, CAST(decade AS INTEGER) AS decade, word, CAST(SUM(cnt) AS BIGINT) AS count,
       false AS is_total FROM uni GROUP BY ALL
UNION ALL
SELECT corpus, CAST(decade AS INTEGER), NULL, CAST(SUM(cnt) AS BIGINT), true FROM uni GROUP BY ALL"""

BIGRAM_DECADE_JOB_SQL = f"""
WITH {DECADE_COUNTS_CTE}
SELECT corpus, CAST(decade AS INTEGER) AS decade, w1, w2, c12 FROM pc"""

DECADE_TOTALS_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE}
SELECT corpus, CAST(year - year % 10 AS INTEGER) AS decade, CAST(SUM(cnt) AS BIGINT) AS n,
       COUNT(*) AS records
FROM u_out WHERE outcome = 'ok' GROUP BY ALL"""

INGEST_UNIGRAM_RECORDS_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE}
SELECT shard, rec_key, corpus, delivered_at, word, year, cnt AS count
FROM u_out WHERE outcome = 'ok'"""

INGEST_BIGRAM_RECORDS_SQL = f"""
WITH {BIGRAM_OUTCOMES_CTE}
SELECT shard, rec_key, corpus, delivered_at, w1, w2, year, cnt AS count
FROM b_out WHERE outcome = 'ok'"""

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE}, {BIGRAM_OUTCOMES_CTE}
SELECT 'unigram_records' AS source, shard, rec_key, corpus, delivered_at, value, outcome AS reason
FROM u_out WHERE outcome <> 'ok'
UNION ALL
SELECT 'bigram_records', shard, rec_key, corpus, delivered_at, value, outcome
FROM b_out WHERE outcome <> 'ok'"""

LOAD_STOP_LISTS_SQL = f"""
WITH {STOP_WORDS_CTE}
SELECT word FROM stop"""


# --- saved stages ------------------------------------------------------------

_LAYOUTS = {
    "unigram_counts": (["word"], ["count"]),
    "bigram_counts": (["w1", "w2"], ["c12"]),
    "with_left": (["w1", "w2"], ["c12", "c1"]),
    "pair_stats": (["w1", "w2"], ["c12", "c1", "c2", "n"]),
}


def _stage_typed_cte(stage: str) -> str:
    words, counts = _LAYOUTS[stage]
    cols = [f"{_int('p[1]', 'INTEGER')} AS decade"]
    for i, w in enumerate(words, start=2):
        cols.append(f"p[{i}] AS {w}")
    for i, c in enumerate(counts, start=2 + len(words)):
        cols.append(f"{_int(f'p[{i}]', 'BIGINT')} AS {c}")
    ok = " AND ".join([f"len(p) >= {1 + len(words) + len(counts)}", "decade IS NOT NULL"]
                      + [f"{c} IS NOT NULL" for c in counts])
    return f"""
{stage}_split AS (
  SELECT run_id, string_split({_trim('line')}, chr(9)) AS p FROM stage_lines
  WHERE stage = '{stage}' AND {_trim('line')} <> ''),
{stage}_typed AS (SELECT run_id, p, {', '.join(cols)} FROM {stage}_split),
{stage}_checked AS (SELECT *, ({ok}) AS ok FROM {stage}_typed)"""


def _stage_cte(stage: str) -> str:
    words, counts = _LAYOUTS[stage]
    if stage == "unigram_counts":
        key = "run_id, decade, CASE WHEN word = '*TOTAL*' THEN NULL ELSE word END, word = '*TOTAL*'"
        sel = ("run_id, decade, CASE WHEN word = '*TOTAL*' THEN NULL ELSE word END AS word, "
               "min(count) AS count, word = '*TOTAL*' AS is_total")
        having = "min(count) = max(count)"
    else:
        key = ", ".join(["run_id", "decade", *words])
        sel = ", ".join([key, *[f"min({c}) AS {c}" for c in counts]])
        having = " AND ".join(f"min({c}) = max({c})" for c in counts)
    return f"""{_stage_typed_cte(stage)},
{stage} AS (SELECT {sel} FROM {stage}_checked WHERE ok GROUP BY {key} HAVING {having})"""


ALL_STAGES_CTE = ",".join(_stage_cte(s) for s in _LAYOUTS)

READ_STAGE_UNIGRAM_COUNTS_SQL = f"WITH {_stage_cte('unigram_counts')} SELECT * FROM unigram_counts"
READ_STAGE_BIGRAM_COUNTS_SQL = f"WITH {_stage_cte('bigram_counts')} SELECT * FROM bigram_counts"
READ_STAGE_WITH_LEFT_SQL = f"WITH {_stage_cte('with_left')} SELECT * FROM with_left"
READ_STAGE_PAIR_STATS_SQL = f"WITH {_stage_cte('pair_stats')} SELECT * FROM pair_stats"

_JOIN_LEFT = """
  SELECT b.run_id, b.decade, b.w1, b.w2, b.c12, u.count AS c1
  FROM bigram_counts b JOIN unigram_counts u
    ON u.run_id = b.run_id AND u.decade = b.decade AND u.word = b.w1 AND NOT u.is_total
  WHERE u.count >= 0"""

JOIN_LEFT_UNIGRAM_JOB_SQL = f"""
WITH {_stage_cte('unigram_counts')}, {_stage_cte('bigram_counts')}
{_JOIN_LEFT}"""


def _join_right(src: str) -> str:
    return f"""
  SELECT l.run_id, l.decade, l.w1, l.w2, l.c12, l.c1, u.count AS c2, t.count AS n
  FROM {src} l
  JOIN unigram_counts u ON u.run_id = l.run_id AND u.decade = l.decade AND u.word = l.w2
                        AND NOT u.is_total
  JOIN unigram_counts t ON t.run_id = l.run_id AND t.decade = l.decade AND t.is_total
  WHERE t.count > 0"""


JOIN_RIGHT_TOTAL_JOB_SQL = f"""
WITH {_stage_cte('unigram_counts')}, {_stage_cte('with_left')}
{_join_right('with_left')}"""


def _ranked_runs(stats: str) -> str:
    return f"""
{_scored(stats, 'run_id, decade')}
SELECT * FROM (
  SELECT run_id, decade, w1, w2, llr, c12, c1, c2, n,
         CAST(row_number() OVER (PARTITION BY run_id, decade
                                 ORDER BY round(llr, 6) DESC, w1, w2) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 100"""


LLR_TOPK_JOB_SQL = f"WITH {_stage_cte('pair_stats')}, {_ranked_runs('pair_stats')}"

RESUME_AFTER_STOP_SQL = f"""
WITH {ALL_STAGES_CTE},
new_left AS ({_JOIN_LEFT}),
all_left AS (SELECT * FROM new_left UNION ALL SELECT * FROM with_left),
new_stats AS ({_join_right('all_left')}),
all_stats AS (SELECT * FROM new_stats UNION ALL SELECT * FROM pair_stats),
{_ranked_runs('all_stats')}"""

STAGE_TSV_ROUNDTRIP_SQL = f"""
WITH {ALL_STAGES_CTE}
SELECT run_id, 'unigram_counts' AS stage,
       concat_ws(chr(9), CAST(decade AS VARCHAR), CASE WHEN is_total THEN '*TOTAL*' ELSE word END,
                 CAST(count AS VARCHAR)) AS line FROM unigram_counts
UNION ALL SELECT run_id, 'bigram_counts', concat_ws(chr(9), CAST(decade AS VARCHAR), w1, w2,
                 CAST(c12 AS VARCHAR)) FROM bigram_counts
UNION ALL SELECT run_id, 'with_left', concat_ws(chr(9), CAST(decade AS VARCHAR), w1, w2,
                 CAST(c12 AS VARCHAR), CAST(c1 AS VARCHAR)) FROM with_left
UNION ALL SELECT run_id, 'pair_stats', concat_ws(chr(9), CAST(decade AS VARCHAR), w1, w2,
                 CAST(c12 AS VARCHAR), CAST(c1 AS VARCHAR), CAST(c2 AS VARCHAR),
                 CAST(n AS VARCHAR)) FROM pair_stats"""

_CELL_OK = ("(c12 >= 0 AND CAST(c1 AS HUGEINT) - c12 >= 0 AND CAST(c2 AS HUGEINT) - c12 >= 0 "
            "AND CAST(n AS HUGEINT) - c1 - c2 + c12 >= 0)")

SAVED_RUN_DROP_REPORT_SQL = f"""
WITH {ALL_STAGES_CTE},
words AS (SELECT run_id, decade, word, count FROM unigram_counts WHERE NOT is_total),
tots AS (SELECT run_id, decade, count AS n FROM unigram_counts WHERE is_total),
b AS (
  SELECT b.run_id, b.decade, b.w1, b.w2, b.c12, a.count AS c1, true AS check_w1
  FROM bigram_counts b LEFT JOIN words a ON a.run_id = b.run_id AND a.decade = b.decade AND a.word = b.w1
  UNION ALL
  SELECT run_id, decade, w1, w2, c12, c1, false FROM with_left),
j AS (
  SELECT b.*, c.count AS c2, t.n FROM b
  LEFT JOIN words c ON c.run_id = b.run_id AND c.decade = b.decade AND c.word = b.w2
  LEFT JOIN tots t ON t.run_id = b.run_id AND t.decade = b.decade),
outcomes AS (
  SELECT run_id, CASE WHEN check_w1 AND (c1 IS NULL OR c1 < 0) THEN 'no_w1'
                      WHEN c2 IS NULL THEN 'no_w2' WHEN n IS NULL OR n <= 0 THEN 'no_total'
                      WHEN NOT {_CELL_OK} THEN 'negative_cell' ELSE 'scored' END AS outcome FROM j
  UNION ALL
  SELECT run_id, CASE WHEN NOT {_CELL_OK} THEN 'negative_cell' ELSE 'scored' END FROM pair_stats
  UNION ALL SELECT run_id, 'bad_line' FROM unigram_counts_checked WHERE NOT ok
  UNION ALL SELECT run_id, 'bad_line' FROM bigram_counts_checked WHERE NOT ok
  UNION ALL SELECT run_id, 'bad_line' FROM with_left_checked WHERE NOT ok
  UNION ALL SELECT run_id, 'bad_line' FROM pair_stats_checked WHERE NOT ok)
SELECT run_id, outcome, COUNT(*) AS rows FROM outcomes GROUP BY ALL"""


# --- text files --------------------------------------------------------------

_LWS = r"[ \t\v\f]+"


def _lines(body: str) -> str:
    return (f"CASE WHEN {body} = '' THEN []::VARCHAR[] ELSE string_split_regex("
            f"regexp_replace({body}, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END")


def _tokens(line: str) -> str:
    return (f"CASE WHEN {line} = '' THEN [''] WHEN regexp_full_match({line}, '{_LWS}') "
            f"THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace({line}, '{_LWS}$', ''), "
            f"'{_LWS}') END")


TOKENIZE_TEXT_FILES_SQL = f"""
WITH f AS (SELECT path, {_lines('body')} AS ls FROM text_files),
l AS (SELECT path, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS line_no FROM f),
t AS (SELECT path, line_no, {_tokens('line')} AS ts FROM l)
SELECT path, CAST(line_no AS BIGINT) AS line_no,
       CAST(unnest(generate_series(1, len(ts))) AS INTEGER) AS pos, unnest(ts) AS token FROM t"""

WORD_COUNT_JOB_SQL = f"""
SELECT token AS word, COUNT(*) AS count FROM ({TOKENIZE_TEXT_FILES_SQL}) GROUP BY ALL"""

WORD_COUNT_DOCUMENTS_SQL = f"""
WITH f AS (SELECT {_lines('text')} AS ls FROM documents WHERE text IS NOT NULL),
l AS (SELECT unnest(ls) AS line FROM f),
t AS (SELECT unnest({_tokens('line')}) AS word FROM l)
SELECT word, COUNT(*) AS count FROM t GROUP BY ALL"""

FILE_LINE_STATS_SQL = f"""
WITH f AS (SELECT path, body, {_lines('body')} AS ls FROM text_files)
SELECT path, CAST(len(ls) AS BIGINT) AS lines,
       CAST(len(list_filter(ls, lambda x: x = '')) AS BIGINT) AS empty_lines,
       CAST(len(list_filter(ls, lambda x: regexp_full_match(x, '{_LWS}'))) AS BIGINT) AS blank_lines,
       CAST(coalesce(list_max(list_transform(ls, lambda x: length(x))), 0) AS BIGINT) AS max_line_chars,
       contains(body, chr(13) || chr(10)) AS crlf,
       regexp_matches(body, '[\\r\\n]$') AS final_newline,
       CAST(octet_length(encode(body)) AS BIGINT) AS bytes
FROM f"""

COMPACT_TEXT_FILES_SQL = f"""
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, {_lines('body')} AS ls
  FROM text_files
  WHERE NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '\\_%' ESCAPE '\\'
             OR regexp_extract(path, '([^/]*)$', 1) LIKE '.%')),
l AS (SELECT folder, path, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS i FROM f)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY path, i) AS line_no, line FROM l"""




# --- profiles and audits -----------------------------------------------------

_PAIR_JOINED = """
pj AS (
  SELECT pc.corpus, pc.decade, pc.w1, pc.w2, pc.c12, a.count AS c1, b.count AS c2, t.n
  FROM pc
  LEFT JOIN wc a ON a.corpus = pc.corpus AND a.decade = pc.decade AND a.word = pc.w1
  LEFT JOIN wc b ON b.corpus = pc.corpus AND b.decade = pc.decade AND b.word = pc.w2
  LEFT JOIN tot t ON t.corpus = pc.corpus AND t.decade = pc.decade),
po AS (
  SELECT *, CASE WHEN c1 IS NULL THEN 'no_w1' WHEN c1 < 0 THEN 'neg_w1' WHEN c2 IS NULL THEN 'no_w2'
                 WHEN n IS NULL OR n <= 0 THEN 'no_total' WHEN NOT """ + _CELL_OK + """
                 THEN 'negative_cell' ELSE 'scored' END AS outcome
  FROM pj)"""

INCONSISTENT_PAIRS_SQL = f"""
WITH {DECADE_COUNTS_CTE}, {_PAIR_JOINED}
SELECT corpus, CAST(decade AS INTEGER) AS decade, w1, w2, c12, c1, c2, n,
       c12 AS o11, c1 - c12 AS o12, c2 - c12 AS o21, n - c1 - c2 + c12 AS o22
FROM po WHERE outcome = 'negative_cell'"""

UNMATCHED_PAIRS_SQL = f"""
WITH {DECADE_COUNTS_CTE}, {_PAIR_JOINED}
SELECT corpus, CAST(decade AS INTEGER) AS decade, w1, w2, c12, outcome AS reason
FROM po WHERE outcome IN ('no_w1', 'neg_w1', 'no_w2', 'no_total')"""

VOCABULARY_SIZE_PER_DECADE_SQL = f"""
WITH {DECADE_COUNTS_CTE}
SELECT corpus, CAST(decade AS INTEGER) AS decade, COUNT(*) AS words,
       COUNT(*) FILTER (WHERE count = 1) AS hapax,
       (COUNT(*) FILTER (WHERE count = 1)) / COUNT(*) AS hapax_share
FROM wc GROUP BY ALL"""

WORD_FREQUENCY_TREND_SQL = f"""
WITH {DECADE_COUNTS_CTE}
SELECT wc.corpus, CAST(wc.decade AS INTEGER) AS decade, word, count,
       CASE WHEN n > 0 THEN count * 1000000.0 / n END AS per_million
FROM wc JOIN tot USING (corpus, decade)"""

TOP_WORDS_PER_DECADE_SQL = f"""
WITH {DECADE_COUNTS_CTE}
SELECT * FROM (
  SELECT corpus, CAST(decade AS INTEGER) AS decade, word, count,
         CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY count DESC, word)
              AS INTEGER) AS rank
  FROM wc WHERE word NOT IN (SELECT word FROM stop)) WHERE rank <= 20"""

TOP_PAIRS_BY_COUNT_SQL = f"""
WITH {DECADE_COUNTS_CTE}
SELECT * FROM (
  SELECT corpus, CAST(decade AS INTEGER) AS decade, w1, w2, c12,
         CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY c12 DESC, w1, w2)
              AS INTEGER) AS rank
  FROM pc) WHERE rank <= 100"""

STOPWORD_REMOVED_SHARE_SQL = f"""
WITH {BIGRAM_OUTCOMES_CTE}, {STOP_WORDS_CTE},
f AS (SELECT corpus, year - year % 10 AS decade, cnt,
             (w1 IN (SELECT word FROM stop) OR w2 IN (SELECT word FROM stop)) AS removed
      FROM b_out WHERE outcome = 'ok')
SELECT corpus, CAST(decade AS INTEGER) AS decade, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE removed) AS rows_removed, CAST(SUM(cnt) AS BIGINT) AS count_in,
       CAST(coalesce(SUM(cnt) FILTER (WHERE removed), 0) AS BIGINT) AS count_removed,
       CASE WHEN SUM(cnt) <> 0 THEN coalesce(SUM(cnt) FILTER (WHERE removed), 0) / SUM(cnt) END
         AS removed_share
FROM f GROUP BY ALL"""

CORPUS_PROFILE_PER_DECADE_SQL = f"""
WITH {DECADE_COUNTS_CTE}, {_PAIR_JOINED},
keys AS (SELECT DISTINCT corpus, decade FROM uni UNION SELECT DISTINCT corpus, year - year % 10
         FROM b_out WHERE outcome = 'ok'),
ur AS (SELECT corpus, decade, COUNT(*) AS r, CAST(SUM(cnt) AS BIGINT) AS n FROM uni GROUP BY ALL),
br AS (SELECT corpus, year - year % 10 AS decade, COUNT(*) AS r FROM b_out WHERE outcome = 'ok'
       GROUP BY ALL),
w AS (SELECT corpus, decade, COUNT(*) AS r FROM wc GROUP BY ALL),
p AS (SELECT corpus, decade, COUNT(*) AS r FROM pc GROUP BY ALL),
s AS (SELECT corpus, decade, COUNT(*) AS r FROM po WHERE outcome = 'scored' GROUP BY ALL)
SELECT k.corpus, CAST(k.decade AS INTEGER) AS decade, coalesce(ur.r, 0) AS unigram_rows,
       coalesce(br.r, 0) AS bigram_rows, ur.n, coalesce(w.r, 0) AS words, coalesce(p.r, 0) AS pairs,
       coalesce(s.r, 0) AS scored
FROM keys k
LEFT JOIN ur USING (corpus, decade) LEFT JOIN br USING (corpus, decade)
LEFT JOIN w USING (corpus, decade) LEFT JOIN p USING (corpus, decade)
LEFT JOIN s USING (corpus, decade)"""

UNIGRAM_BIGRAM_AGREEMENT_SQL = f"""
WITH {DECADE_COUNTS_CTE},
ab AS (SELECT corpus, year - year % 10 AS decade, w1, w2, cnt FROM b_out WHERE outcome = 'ok'),
a1 AS (SELECT corpus, decade, w1 AS word, SUM(cnt) AS s FROM ab GROUP BY ALL),
a2 AS (SELECT corpus, decade, w2 AS word, SUM(cnt) AS s FROM ab GROUP BY ALL),
keys AS (SELECT corpus, decade, word FROM wc UNION SELECT corpus, decade, word FROM a1
         UNION SELECT corpus, decade, word FROM a2)
SELECT k.corpus, CAST(k.decade AS INTEGER) AS decade, k.word, wc.count AS unigram,
       CAST(coalesce(a1.s, 0) AS BIGINT) AS as_w1, CAST(coalesce(a2.s, 0) AS BIGINT) AS as_w2,
       (wc.count IS NULL OR coalesce(a1.s, 0) > wc.count OR coalesce(a2.s, 0) > wc.count) AS exceeds
FROM keys k
LEFT JOIN wc USING (corpus, decade, word) LEFT JOIN a1 USING (corpus, decade, word)
LEFT JOIN a2 USING (corpus, decade, word)"""

NEW_WORDS_PER_DECADE_SQL = f"""
WITH {DECADE_COUNTS_CTE},
f AS (SELECT corpus, word, min(decade) AS first FROM wc GROUP BY ALL)
SELECT wc.corpus, CAST(wc.decade AS INTEGER) AS decade, COUNT(*) AS words,
       COUNT(*) FILTER (WHERE f.first = wc.decade) AS new_words
FROM wc JOIN f USING (corpus, word) GROUP BY ALL"""

YEAR_HISTOGRAM_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE}, {BIGRAM_OUTCOMES_CTE},
a AS (SELECT 'unigram_records' AS source, corpus, year, cnt FROM u_out WHERE outcome = 'ok'
      UNION ALL SELECT 'bigram_records', corpus, year, cnt FROM b_out WHERE outcome = 'ok')
SELECT source, corpus, year, CAST(year - year % 10 AS INTEGER) AS decade, COUNT(*) AS rows,
       CAST(SUM(cnt) AS BIGINT) AS count
FROM a GROUP BY source, corpus, year"""

REJECT_SUMMARY_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE}, {BIGRAM_OUTCOMES_CTE}
SELECT 'unigram_records' AS source, corpus, shard, outcome, COUNT(*) AS rows FROM u_out GROUP BY ALL
UNION ALL
SELECT 'bigram_records', corpus, shard, outcome, COUNT(*) FROM b_out GROUP BY ALL"""

DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT * FROM (
  SELECT 'unigram_records' AS source, shard, rec_key, value, corpus, delivered_at FROM unigram_records
  QUALIFY row_number() OVER (PARTITION BY shard, rec_key
                             ORDER BY delivered_at DESC, value ASC NULLS LAST) = 1)
UNION ALL
SELECT * FROM (
  SELECT 'bigram_records', shard, rec_key, value, corpus, delivered_at FROM bigram_records
  QUALIFY row_number() OVER (PARTITION BY shard, rec_key
                             ORDER BY delivered_at DESC, value ASC NULLS LAST) = 1)"""


def _audit(table: str) -> str:
    return f"""
SELECT '{table}' AS source, r.shard, COUNT(*) AS rows, COUNT(DISTINCT r.rec_key) AS records,
       COUNT(*) - COUNT(DISTINCT r.rec_key) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT rec_key FROM {table} x WHERE x.shard = r.shard
          GROUP BY rec_key HAVING COUNT(DISTINCT coalesce(value, chr(1) || 'null')) > 1))
         AS changed_records,
       min(r.delivered_at) AS first_delivery, max(r.delivered_at) AS last_delivery,
       COUNT(*) FILTER (WHERE r.delivered_at > f.first + INTERVAL 24 HOUR) AS late_rows
FROM {table} r JOIN (SELECT shard, min(delivered_at) AS first FROM {table} GROUP BY shard) f
  USING (shard)
GROUP BY r.shard"""


SHARD_DELIVERY_AUDIT_SQL = (
    _audit("unigram_records") + "\nUNION ALL\n" + _audit("bigram_records")
)

STOP_LIST_AUDIT_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE},
e AS (SELECT list_name, {_trim('line')} AS word FROM stop_list_lines),
s AS (SELECT word, list_sort(list_distinct(list(list_name))) AS lists, COUNT(*) AS entries
      FROM e WHERE word <> '' AND NOT starts_with(word, '#') GROUP BY word),
c AS (SELECT word, SUM(cnt) AS s FROM u_out WHERE outcome = 'ok' GROUP BY word)
SELECT s.word, s.lists, s.entries, CAST(coalesce(c.s, 0) AS BIGINT) AS unigram_count
FROM s LEFT JOIN c USING (word)"""

SPELLING_VARIANTS_SQL = f"""
WITH {DECADE_COUNTS_CTE},
s AS (SELECT corpus, word, SUM(count) AS count FROM wc GROUP BY ALL),
f AS (SELECT *, lower(nfc_normalize(word)) AS folded FROM s)
SELECT corpus, folded, COUNT(*) AS spellings, list_sort(list(word)) AS spelling_list,
       CAST(SUM(count) AS BIGINT) AS count, arg_min(word, (-count, word)) AS top_spelling
FROM f GROUP BY corpus, folded HAVING COUNT(*) >= 2"""


# --- variants of the ranking ---------------------------------------------------

ALL_YEARS_SCORED_CTE = f"""
WITH {DECADE_COUNTS_CTE},
wa AS (SELECT corpus, word, CAST(SUM(count) AS BIGINT) AS count FROM wc GROUP BY ALL),
ta AS (SELECT corpus, CAST(SUM(count) AS BIGINT) AS n FROM wa GROUP BY ALL),
pa AS (SELECT corpus, w1, w2, CAST(SUM(c12) AS BIGINT) AS c12 FROM pc GROUP BY ALL),
ps AS (
  SELECT pa.corpus, pa.w1, pa.w2, pa.c12, a.count AS c1, b.count AS c2, t.n FROM pa
  JOIN wa a ON a.corpus = pa.corpus AND a.word = pa.w1
  JOIN wa b ON b.corpus = pa.corpus AND b.word = pa.w2
  JOIN ta t ON t.corpus = pa.corpus WHERE t.n > 0),
{_scored('ps', 'corpus')}"""

COLLOCATIONS_ALL_YEARS_SQL = ALL_YEARS_SCORED_CTE + """
SELECT * FROM (
  SELECT corpus, w1, w2, llr, c12, c1, c2, n,
         CAST(row_number() OVER (PARTITION BY corpus ORDER BY round(llr, 6) DESC, w1, w2)
              AS INTEGER) AS rank
  FROM scored) WHERE rank <= 100"""

COLLOCATIONS_LATEST_DELIVERY_SQL = (
    "WITH unigram_records AS (SELECT shard, rec_key, value, corpus, delivered_at FROM ("
    + DEDUPE_REDELIVERED_RECORDS_SQL
    + ") WHERE source = 'unigram_records'), bigram_records AS (SELECT shard, rec_key, value, "
    "corpus, delivered_at FROM (" + DEDUPE_REDELIVERED_RECORDS_SQL
    + ") WHERE source = 'bigram_records')\n" + COLLOCATIONS_BY_DECADE_SQL
)

RANKED_REPORT_LINES_SQL = f"""
WITH top AS ({COLLOCATIONS_BY_DECADE_SQL})
SELECT corpus, decade, rank,
       row_number() OVER (ORDER BY corpus, decade, rank) AS seq,
       concat_ws(chr(9), CAST(decade AS VARCHAR), w1, w2, printf('%.6f', llr),
                 CAST(c12 AS VARCHAR), CAST(c1 AS VARCHAR), CAST(c2 AS VARCHAR),
                 CAST(n AS VARCHAR)) AS line
FROM top"""

COLLOCATION_RANK_CHANGES_SQL = f"""
WITH top AS ({COLLOCATIONS_BY_DECADE_SQL}),
d AS (SELECT DISTINCT corpus, decade FROM top),
both_d AS (SELECT a.corpus, a.decade FROM d a JOIN d b ON b.corpus = a.corpus
           AND b.decade = a.decade + 10),
x AS (
  SELECT coalesce(b.corpus, a.corpus) AS corpus, coalesce(b.decade, a.decade - 10) AS decade,
         coalesce(b.w1, a.w1) AS w1, coalesce(b.w2, a.w2) AS w2,
         b.rank AS rank_before, a.rank AS rank_after
  FROM (SELECT * FROM top) b FULL JOIN (SELECT * FROM top) a
    ON a.corpus = b.corpus AND a.decade = b.decade + 10 AND a.w1 = b.w1 AND a.w2 = b.w2)
SELECT x.corpus, CAST(x.decade AS INTEGER) AS decade, w1, w2,
       CASE WHEN rank_before IS NULL THEN 'entered' ELSE 'left' END AS change,
       rank_before, rank_after
FROM x JOIN both_d USING (corpus, decade)
WHERE rank_before IS NULL OR rank_after IS NULL"""

PERSISTENT_COLLOCATIONS_SQL = f"""
WITH top AS ({COLLOCATIONS_BY_DECADE_SQL})
SELECT corpus, w1, w2, COUNT(*) AS decades, min(decade) AS first_decade,
       max(decade) AS last_decade, min(rank) AS best_rank, max(llr) AS max_llr
FROM top GROUP BY ALL HAVING COUNT(*) >= 3"""

_JUDGED_CTE = r"""
jv AS (
  SELECT corpus, regexp_replace(w1, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS w1,
         regexp_replace(w2, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS w2, verdict
  FROM pair_judgments),
judged AS (
  SELECT corpus, w1, w2,
         CASE WHEN COUNT(*) FILTER (WHERE verdict = 'good') > COUNT(*) FILTER (WHERE verdict = 'bad')
              THEN 'good'
              WHEN COUNT(*) FILTER (WHERE verdict = 'bad') > COUNT(*) FILTER (WHERE verdict = 'good')
              THEN 'bad' END AS verdict
  FROM jv GROUP BY ALL)"""

JUDGED_PRECISION_AT_K_SQL = f"""
WITH top AS ({COLLOCATIONS_BY_DECADE_SQL}), {_JUDGED_CTE},
c AS (SELECT DISTINCT corpus, w1, w2 FROM top)
SELECT c.corpus, COUNT(*) AS candidates, COUNT(verdict) AS judged,
       COUNT(*) FILTER (WHERE verdict = 'good') AS good,
       CASE WHEN COUNT(verdict) > 0 THEN (COUNT(*) FILTER (WHERE verdict = 'good')) / COUNT(verdict)
       END AS precision
FROM c LEFT JOIN judged USING (corpus, w1, w2) GROUP BY c.corpus"""

JUDGED_PAIR_SCORES_SQL = f"""
WITH s AS ({SCORE_ALL_PAIRS_SQL}), top AS ({COLLOCATIONS_BY_DECADE_SQL}), {_JUDGED_CTE}
SELECT j.corpus, j.w1, j.w2, j.verdict, s.decade, s.llr, s.c12, top.rank
FROM judged j
LEFT JOIN s ON s.corpus = j.corpus AND s.w1 = j.w1 AND s.w2 = j.w2
LEFT JOIN top ON top.corpus = s.corpus AND top.decade = s.decade AND top.w1 = s.w1
              AND top.w2 = s.w2"""

LLR_THRESHOLD_FIT_SQL = f"""
WITH s AS ({SCORE_ALL_PAIRS_SQL}), {_JUDGED_CTE},
p AS (SELECT j.corpus, j.w1, j.w2, j.verdict, max(s.llr) AS score FROM judged j
      JOIN s ON s.corpus = j.corpus AND s.w1 = j.w1 AND s.w2 = j.w2
      WHERE j.verdict IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT corpus, score AS t FROM p),
acc AS (
  SELECT t.corpus, t.t,
         COUNT(*) FILTER (WHERE (p.score >= t.t) = (p.verdict = 'good')) AS rightn,
         COUNT(*) AS pairs, COUNT(*) FILTER (WHERE p.verdict = 'good') AS good
  FROM t JOIN p USING (corpus) GROUP BY ALL)
SELECT corpus, t AS threshold, rightn / pairs AS accuracy, pairs, good FROM acc
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY rightn DESC, t) = 1"""

COLLOCATION_DECADE_SHIFT_SQL = f"""
WITH s AS ({SCORE_ALL_PAIRS_SQL})
SELECT a.corpus, a.decade, a.w1, a.w2, a.llr AS llr_before, b.llr AS llr_after,
       b.llr - a.llr AS change
FROM s a JOIN s b ON b.corpus = a.corpus AND b.decade = a.decade + 10 AND b.w1 = a.w1
                 AND b.w2 = a.w2"""


# --- words and phrases -----------------------------------------------------------

_ABOVE = "CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2"

COLLOCATION_DICTIONARY_SQL = ALL_YEARS_SCORED_CTE + f""",
good AS (SELECT * FROM scored WHERE {_ABOVE}),
entries AS (
  SELECT corpus, w1 AS headword, 'after' AS side, w2 AS partner, llr, c12 FROM good
  UNION ALL SELECT corpus, w2, 'before', w1, llr, c12 FROM good)
SELECT corpus, headword, side, partner, rank, llr, c12 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY corpus, headword, side
    ORDER BY round(llr, 6) DESC, partner) AS INTEGER) AS rank FROM entries) WHERE rank <= 10"""

WORD_USAGE_CHANGE_SQL = f"""
WITH good AS (
  SELECT *, ln(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2)) AS a
  FROM ({SCORE_ALL_PAIRS_SQL}) WHERE c12 > 0 AND {_ABOVE}),
e AS (SELECT corpus, decade, w1 AS word, 'after' AS side, w2 AS partner, a FROM good
      UNION ALL SELECT corpus, decade, w2, 'before', w1, a FROM good),
size AS (SELECT corpus, decade, word, sqrt(SUM(a * a)) AS len, COUNT(*) AS n FROM e GROUP BY ALL),
dot AS (SELECT x.corpus, x.decade, x.word, SUM(x.a * y.a) AS s, COUNT(*) AS n FROM e x JOIN e y
  ON x.corpus = y.corpus AND x.word = y.word AND x.side = y.side AND x.partner = y.partner
  AND y.decade = x.decade + 10 GROUP BY ALL)
SELECT b.corpus, b.word, b.decade, coalesce(s, 0) / (b.len * l.len) AS similarity,
       b.n AS entries_before, l.n AS entries_after, coalesce(dot.n, 0) AS shared
FROM size b JOIN size l ON b.corpus = l.corpus AND b.word = l.word AND l.decade = b.decade + 10
LEFT JOIN dot ON dot.corpus = b.corpus AND dot.word = b.word AND dot.decade = b.decade"""

DECADE_KEYWORDS_SQL = f"""
WITH {DECADE_COUNTS_CTE},
cw AS (SELECT corpus, word, CAST(SUM(count) AS BIGINT) AS corpus_count FROM wc GROUP BY ALL),
ct AS (SELECT corpus, CAST(SUM(n) AS BIGINT) AS corpus_total FROM tot GROUP BY ALL),
ps AS (SELECT corpus, decade, word AS w1, '' AS w2, count AS c12, tot.n AS c1, corpus_count AS c2, corpus_total AS n
  FROM wc JOIN tot USING (corpus, decade) JOIN cw USING (corpus, word) JOIN ct USING (corpus)
  WHERE corpus_total > 0),
{_scored('ps', 'corpus, decade')}
SELECT corpus, CAST(decade AS INTEGER) AS decade, w1 AS word, rank, llr, c12 AS count, c1 AS decade_total,
       c2 AS corpus_count, n AS corpus_total
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1)
  AS INTEGER) AS rank FROM scored WHERE {_ABOVE}) WHERE rank <= 100"""

STOP_LIST_SUGGESTIONS_SQL = ALL_YEARS_SCORED_CTE.replace(
    """outcome = 'ok' AND w1 NOT IN (SELECT word FROM stop)
         AND w2 NOT IN (SELECT word FROM stop)""", "outcome = 'ok'") + """,
e AS (SELECT corpus, w1 AS word, c1 AS count, llr, c12 FROM scored
      UNION ALL SELECT corpus, w2, c2, llr, c12 FROM scored WHERE w1 <> w2),
w AS (SELECT corpus, word, MAX(count) AS count, COUNT(*) AS pairs, SUM(llr) / SUM(c12) AS association
      FROM e GROUP BY corpus, word HAVING SUM(c12) <> 0),
m AS (SELECT corpus, median(count) AS mc, median(association) AS ma FROM w
      WHERE word IN (SELECT word FROM stop) GROUP BY corpus)
SELECT corpus, word, count, pairs, association FROM w JOIN m USING (corpus)
WHERE word NOT IN (SELECT word FROM stop) AND count >= mc AND round(association, 6) <= round(ma, 6)"""

FIND_COLLOCATIONS_IN_FILES_SQL = f"""
WITH t AS ({TOKENIZE_TEXT_FILES_SQL}),
known AS (SELECT w1, w2, MAX(llr) AS best_llr FROM ({COLLOCATIONS_BY_DECADE_SQL}) GROUP BY ALL)
SELECT a.path, a.line_no, a.pos, w1, w2, best_llr FROM t a
JOIN t b ON a.path = b.path AND a.line_no = b.line_no AND b.pos = a.pos + 1
JOIN known ON w1 = a.token AND w2 = b.token"""

SMOOTHED_NEXT_WORDS_SQL = f"""
WITH {BIGRAM_OUTCOMES_CTE},
c AS (SELECT corpus, w1, w2, SUM(cnt) AS c FROM b_out WHERE outcome = 'ok' GROUP BY ALL HAVING SUM(cnt) > 0),
a AS (SELECT corpus, w1, SUM(c) AS ca, COUNT(*) AS f FROM c GROUP BY ALL),
k AS (SELECT corpus, COUNT(*) AS pairs, coalesce(COUNT(*) FILTER (c = 1) / nullif(COUNT(*) FILTER (c = 1)
      + 2 * COUNT(*) FILTER (c = 2), 0), 0) AS d FROM c GROUP BY ALL),
b AS (SELECT corpus, w2, COUNT(*) AS s FROM c GROUP BY ALL),
p AS (SELECT a.corpus, a.w1 AS word, b.w2 AS next_word, coalesce(c.c, 0) AS count,
             (greatest(coalesce(c.c, 0) - d, 0) + d * f * (s / pairs)) / ca AS p
      FROM a JOIN b USING (corpus) JOIN k USING (corpus) LEFT JOIN c ON c.corpus = a.corpus AND c.w1 = a.w1 AND c.w2 = b.w2)
SELECT corpus, word, next_word, rank, p, CAST(count AS BIGINT) AS count FROM (SELECT *, CAST(row_number() OVER (
  PARTITION BY corpus, word ORDER BY round(p, 12) DESC, next_word) AS INTEGER) AS rank FROM p) WHERE rank <= 10"""

SIMILAR_WORDS_SQL = f"""
{ALL_YEARS_SCORED_CTE},
good AS (
  SELECT *, ln(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2)) AS a FROM scored WHERE c12 > 0 AND {_ABOVE}),
e AS (SELECT corpus, w1 AS word, 'after' AS side, w2 AS partner, a FROM good
      UNION ALL SELECT corpus, w2, 'before', w1, a FROM good),
size AS (SELECT corpus, word, sqrt(SUM(a * a)) AS len FROM e GROUP BY ALL HAVING COUNT(*) >= 20),
w AS (SELECT corpus, word, side, partner, a / len AS a FROM e JOIN size USING (corpus, word)),
sim AS (SELECT x.corpus, x.word, y.word AS neighbour, SUM(x.a * y.a) AS similarity FROM w x JOIN w y
  ON x.corpus = y.corpus AND x.side = y.side AND x.partner = y.partner AND x.word <> y.word GROUP BY ALL)
SELECT corpus, word, neighbour, rank, similarity FROM (SELECT *, CAST(row_number() OVER (
  PARTITION BY corpus, word ORDER BY round(similarity, 12) DESC, neighbour) AS INTEGER) AS rank FROM sim) WHERE rank <= 10"""

SILENT_SHARD_ALERTS_SQL = """
WITH deliveries AS (
  SELECT 'unigram_records' AS source, shard, delivered_at FROM unigram_records
  UNION SELECT 'bigram_records', shard, delivered_at FROM bigram_records),
steps AS (
  SELECT source, shard, delivered_at AS last_delivery, delivered_at + INTERVAL 7 DAY AS alert_at,
         lead(delivered_at) OVER (PARTITION BY source, shard ORDER BY delivered_at) AS resumed_at
  FROM deliveries)
SELECT * FROM steps
WHERE coalesce(resumed_at, (SELECT max(delivered_at) FROM deliveries)) > alert_at"""


def _known_then(outcomes: str) -> str:
    """Each judgment with the latest version of every record that it could know."""
    return f"""
  SELECT j.judgment_id, r.* FROM judged j JOIN {outcomes} r ON r.delivered_at <= j.judged_at
  QUALIFY row_number() OVER (PARTITION BY j.judgment_id, r.shard, r.rec_key
                             ORDER BY r.delivered_at DESC, r.value ASC NULLS LAST) = 1"""


COUNTS_KNOWN_AT_JUDGMENT_SQL = f"""
WITH {UNIGRAM_OUTCOMES_CTE},
{BIGRAM_OUTCOMES_CTE},
judged AS (
  SELECT judgment_id, corpus, judged_at,
         regexp_replace(w1, '^{WS}|{WS}$', '', 'g') AS w1, regexp_replace(w2, '^{WS}|{WS}$', '', 'g') AS w2
  FROM pair_judgments),
known_u AS ({_known_then("u_out")}),
known_b AS ({_known_then("b_out")}),
u AS (
  SELECT judgment_id, SUM(cnt) FILTER (WHERE k.word = j.w1) AS c1, SUM(cnt) FILTER (WHERE k.word = j.w2) AS c2, SUM(cnt) AS n
  FROM known_u k JOIN judged j USING (judgment_id, corpus) WHERE outcome = 'ok' GROUP BY judgment_id),
b AS (
  SELECT judgment_id, SUM(cnt) AS c12
  FROM known_b k JOIN judged j USING (judgment_id, corpus, w1, w2) WHERE outcome = 'ok' GROUP BY judgment_id)
SELECT judgment_id, corpus, w1, w2, judged_at, CAST(coalesce(c12, 0) AS BIGINT) AS c12, CAST(coalesce(c1, 0) AS BIGINT) AS c1,
       CAST(coalesce(c2, 0) AS BIGINT) AS c2, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM judged LEFT JOIN u USING (judgment_id) LEFT JOIN b USING (judgment_id)"""
