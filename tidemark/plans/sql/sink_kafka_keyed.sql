SELECT seq, encode(CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END) AS key,
       encode(value) AS value FROM sensor_lines
