-- Every pair of documents that shares a shingle is compared, and links are followed to the end.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  ) AS shingle
  FROM placed QUALIFY place < greatest(length - 4, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_found AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other FROM overlaps_found
  JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
