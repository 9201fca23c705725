WITH files AS (
    SELECT file_id, {csv_records} AS records,
           ['depth_m', 'prediction', 'reference_datetime', 'datetime', 'project_id', 'model_id',
            'site_id', 'duration', 'family', 'parameter', 'variable'] AS standard
    FROM submission_files),
lines AS (
    SELECT file_id, standard, records[1] AS header, unnest(records[2:]) AS fields
    FROM files
    WHERE list_sort([label FOR label IN records[1] IF list_contains(standard, label)])
          = list_sort(standard)),
texts AS (
    SELECT file_id, len(fields) <> len(header) AS ragged,
           [nullif(nullif(fields[list_position(header, label)], ''), 'NA')
            FOR label IN standard] AS texts
    FROM lines),
parsed AS (
    SELECT *, [{number_in_field} FOR field IN texts[1:2]] AS numbers,
           [CASE WHEN strftime(try_strptime(field, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                      = field
                 THEN TRY_CAST(field AS TIMESTAMPTZ) END FOR field IN texts[3:4]] AS times
    FROM texts)
SELECT file_id,
       unnest(CASE WHEN NOT malformed THEN struct_pack(
           project_id := texts[5], model_id := texts[6], site_id := texts[7],
           reference_datetime := times[1], datetime := times[2], duration := texts[8],
           depth_m := numbers[1], family := texts[9], parameter := texts[10],
           variable := texts[11], prediction := numbers[2]) END),
       malformed
FROM (SELECT *, ragged OR list_count(numbers) + list_count(times) < list_count(texts[1:4])
                    AS malformed
      FROM parsed)
