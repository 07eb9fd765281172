-- uses: refresh_marts, refresh_marts of extended_log
SELECT mart, earlier.row_count AS previous_row_count, later.* EXCLUDE (mart)
FROM refresh_marts earlier JOIN refresh_marts_of_extended_log later USING (mart)
