WITH p AS (SELECT line_id, arrival_time, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM text_lines),
x AS (SELECT line_id, arrival_time, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word FROM p)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY arrival_time, line_id, pos) AS n FROM x
