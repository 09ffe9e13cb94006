-- Each line with its unquoted fields, which are null if the line is empty or its quoting is broken.
SELECT *,
       CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\n]*),)*') THEN [
           if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1)
       ] END AS fields
FROM feed_lines
