WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq,
       CASE WHEN id = 's1' THEN coalesce(CAST(vc AS VARCHAR), 'null')
            ELSE coalesce(CAST(vc AS VARCHAR), 'null') || ', ' || coalesce(CAST(ts AS VARCHAR), 'null') END AS text
FROM r WHERE id IN ('s1', 's2')
