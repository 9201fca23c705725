WITH pooled AS (
    SELECT reference_date, site_id, sum(n_at_risk)::BIGINT AS n_at_risk,
           sum(n_turned) / sum(n_at_risk) AS probability, min(earliest_time) AS earliest_time
    FROM turnover_date_forecast GROUP BY ALL)
SELECT reference_date,
       row_number() OVER (PARTITION BY reference_date
                          ORDER BY probability DESC, n_at_risk DESC, site_id)::INT AS position,
       site_id, site_name, n_at_risk, probability, earliest_time
FROM pooled JOIN lake_sites USING (site_id)
WHERE probability > 0
QUALIFY position <= 5
