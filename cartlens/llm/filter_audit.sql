WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * len(regexp_replace(body, '[^A-Z]+', '', 'g')) > 3 * len(body),
            regexp_matches(body, '[#$%&*|]'),
            coalesce(doc_id > min(doc_id) OVER (PARTITION BY body), false)] AS fails
    FROM texts
), marks AS (
    SELECT doc_id, max(coalesce(quality = 1, false)::INT) AS good, max(coalesce(toxic = 1, false)::INT) AS toxic
    FROM labels GROUP BY doc_id
), marked AS (
    SELECT part, fails, count(*) AS n, sum(coalesce(good, 0)) AS good, sum(coalesce(toxic, 0)) AS toxic
    FROM failures LEFT JOIN marks USING (doc_id) GROUP BY part, fails
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step,
           [instr('ABCDE', filter_order[i]) FOR i IN range(1, 6)] AS places
    FROM orders, range(1, 6) AS r(step)
), applied AS (
    SELECT part, filter_order, step, n, good, toxic, places[step] AS own, fails[places[step]] AS failed,
           len([1 FOR i IN range(1, step) IF fails[places[i]]]) > 0 AS gone,
           len([1 FOR f IN fails IF f]) AS n_failed
    FROM marked, steps
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT failed AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (failed AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (failed AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed AND n_failed = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (failed AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (failed AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
