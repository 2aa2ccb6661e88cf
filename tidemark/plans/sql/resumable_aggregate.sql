WITH p AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM text_lines)
SELECT w AS word, count(*) AS n FROM p, unnest(t) AS u(w) GROUP BY w
