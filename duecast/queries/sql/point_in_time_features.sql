WITH anchors AS (
    SELECT * FROM $clean_outcomes
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL AND period IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY customer_id, obligation_id, period)
), payment AS (
    SELECT a.seq, p.seq AS payment_seq, paid_pct, bank_adjustment
    FROM anchors a JOIN $active_payments p USING (customer_id, obligation_id)
    WHERE cutoff // 100 < period
    QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY cutoff DESC, p.seq) = 1
), score AS (
    SELECT a.seq, s.seq AS score_seq, p_pay, p_arrears, p_cure
    FROM anchors a JOIN loan_scores s USING (customer_id, obligation_id)
    WHERE score_cutoff < period
    QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY score_cutoff DESC, s.seq) = 1
), profile AS (
    SELECT a.seq, c.seq AS profile_seq, c.* EXCLUDE (seq, customer_id)
    FROM anchors a JOIN customer_profiles c USING (customer_id)
    WHERE 100 * ingestion_year::BIGINT + ingestion_month < period
    QUALIFY row_number() OVER (
        PARTITION BY a.seq
        ORDER BY ingestion_year DESC, ingestion_month DESC, ingestion_day DESC NULLS LAST, c.seq
    ) = 1
)
SELECT seq, customer_id, obligation_id, period, label, payment_seq, score_seq, profile_seq,
       product, division, segment, contacts, n_options, bank_adjustment, doc_type, customer_type,
       party_status, subsegment, office_region,
       CASE WHEN p_pay < 0 THEN NULL WHEN p_pay <= 0.4 THEN 'Baja'
            WHEN p_pay <= 0.7 THEN 'Media' WHEN p_pay <= 1 THEN 'Alta' END AS pay_band,
       CASE WHEN p_arrears < 0 THEN NULL WHEN p_arrears <= 0.4 THEN 'Baja'
            WHEN p_arrears <= 0.7 THEN 'Media' WHEN p_arrears <= 1 THEN 'Alta' END AS arrears_band,
       CASE WHEN p_cure < 0 THEN NULL WHEN p_cure <= 0.4 THEN 'Baja'
            WHEN p_cure <= 0.7 THEN 'Media' WHEN p_cure <= 1 THEN 'Alta' END AS cure_band,
       CASE WHEN paid_pct = 100 THEN 'IGUAL' WHEN paid_pct < 100 THEN 'PAGO_MENOS'
            ELSE 'PAGO_MAS' END AS payment_status,
       CASE WHEN age < 18 THEN 'MENOR' WHEN age > 40 THEN 'AULTO_MAYOR'
            ELSE 'ADULTO_JOVEN' END AS age_band
FROM anchors
LEFT JOIN payment USING (seq)
LEFT JOIN score USING (seq)
LEFT JOIN profile USING (seq)
