"""DuckDB reference queries that define the expected results of corpus jobs."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT kind, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[place:place + 12] FOR place IN range(1, len(words) + 1)]) AS run
    FROM split
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE kind = 'item' AND len(run) = least(13, n_words)
), hits AS (
    SELECT d.id, w.item_id, unnest(range(d.place, d.place + len(w.run))) AS place
    FROM runs d JOIN windows w ON d.run[1] = w.run[1] AND d.run[1:len(w.run)] = w.run
    WHERE d.kind = 'document'
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE kind = 'document'
"""
