-- The non-blank lines of csv_text, each as a list of unquoted fields.
[[CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
       ELSE field END
  FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
 FOR line IN string_split_regex(csv_text, '\r?\n|\r$') IF trim(line, ' ') <> '']
