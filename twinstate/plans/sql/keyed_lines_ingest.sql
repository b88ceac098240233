WITH cleaned AS (
    SELECT file_path, line_no, file_mtime,
           CASE WHEN ends_with(t1, chr(13)) THEN t1[1:length(t1) - 1] ELSE t1 END AS t
    FROM (SELECT *, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS t1
          FROM feed_lines)
), kept AS (
    SELECT * FROM cleaned WHERE t <> '' AND strpos(t, '|') > 0
)
SELECT regexp_extract(file_path, '(^|/)(reported|desired)-state-events/', 2) AS channel,
       row_number() OVER (ORDER BY file_mtime, file_path, line_no) AS seq,
       t[1:strpos(t, '|') - 1] AS device_key, file_mtime AS record_ts,
       t[strpos(t, '|') + 1:] AS payload, file_path, line_no
FROM kept
