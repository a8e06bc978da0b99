-- uses: station_lines
SELECT source_file, line_no, column_no::INT AS column_no,
    regexp_replace(cell, '^[\s\v\x{85}\x{a0}]+|[\s\v\x{85}\x{a0}]+$', '', 'g') AS cell
FROM (SELECT source_file, line_no, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
      FROM (SELECT *, string_split(line, ';') AS cells FROM station_lines))
