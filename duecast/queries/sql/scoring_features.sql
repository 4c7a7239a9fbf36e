SELECT seq,
       coalesce(customer_id::VARCHAR, 'nan') || '#' || coalesce(original_id::VARCHAR, 'nan')
           || '#' || coalesce(obligation_id::VARCHAR, 'nan') AS id,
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
FROM $scoring_table
