CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(TRY_CAST(field AS DOUBLE))
     THEN TRY_CAST(field AS DOUBLE) END
