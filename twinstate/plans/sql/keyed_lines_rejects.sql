-- Non-empty hand-fed lines (after dropping a leading byte-order mark on line 1
-- and one trailing carriage return) that have no '|' separator.
WITH cleaned AS (
    SELECT file_path, line_no, line,
           CASE WHEN ends_with(t1, chr(13)) THEN t1[1:length(t1) - 1] ELSE t1 END AS t
    FROM (SELECT *, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS t1
          FROM feed_lines)
)
SELECT file_path, line_no, line, 'no_separator' AS reason FROM cleaned
WHERE t <> '' AND strpos(t, '|') = 0
