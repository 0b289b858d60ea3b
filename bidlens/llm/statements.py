"""What some of the queries return, in plain SQL for DuckDB. The tests hold the queries to it."""

# For benchmark items of five words or more.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (SELECT side, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts),
shingles AS (
    SELECT DISTINCT side, id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM split
),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE side = 'item')
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.side = 'document'
GROUP BY d.id, i.id, n_shingles
HAVING count(*) >= 0.8 * n_shingles
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS holder
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN holder IS NULL THEN 'response' ELSE 'revisit' END AS record_type, holder AS refers_to
FROM held
"""
