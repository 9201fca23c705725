WITH lines AS (SELECT file_id, unnest(({csv_records})[2:]) AS fields FROM bathymetry_files),
texts AS (
    SELECT file_id, [nullif(nullif(field, ''), 'NA') FOR field IN fields] AS texts FROM lines),
judged AS (
    SELECT *, [{number_in_field} FOR field IN texts[2:]] AS numbers,
           len(texts) <> 5 OR list_count(numbers) < list_count(texts[2:]) AS malformed
    FROM texts)
SELECT file_id,
       unnest(CASE WHEN NOT malformed THEN struct_pack(
           reservoir := texts[1], depth_m := numbers[1], sa_m2 := numbers[2],
           volume_layer_l := numbers[3], volume_below_l := numbers[4]) END),
       malformed
FROM judged
