WITH counts AS (
    SELECT feature, category, count(*) AS n_rows FROM $training_categories GROUP BY ALL
)
SELECT (row_number() OVER slots - 1)::INT AS slot, feature, category, n_rows
FROM counts
WINDOW slots AS (
    ORDER BY list_position(['product', 'division', 'segment', 'contacts', 'n_options',
                            'bank_adjustment', 'doc_type', 'customer_type', 'party_status',
                            'subsegment', 'office_region', 'pay_band', 'arrears_band', 'cure_band',
                            'payment_status', 'age_band'], feature),
             if(feature IN ('contacts', 'n_options', 'doc_type'), category::BIGINT, 0) NULLS LAST,
             category NULLS LAST)
