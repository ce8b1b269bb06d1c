WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
  SELECT DISTINCT doc_id,
         string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM placed
  QUALIFY place <= greatest(n_words - 5, 0)),
sizes AS (
  SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL),
links AS (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 75 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
