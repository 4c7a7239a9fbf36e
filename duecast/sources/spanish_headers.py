"""Header names for raw extracts from the lender's Spanish-language source systems."""

# Maps each canonical column name to its source header name.
SPANISH_HEADERS = {
    # Loans and outcomes
    "customer_id": "nit_enmascarado",
    "original_id": "num_oblig_orig_enmascarado",
    "obligation_id": "num_oblig_enmascarado",
    "period": "fecha_var_rpta_alt",
    "label": "var_rpta_alt",
    "label_type": "tipo_var_rpta_alt",
    "division": "banca",
    "segment": "segmento",
    "product": "producto",
    "amount": "vlr_obligacion",
    "overdue": "vlr_vencido",
    "principal": "saldo_capital",
    "total_debt": "endeudamiento",
    "installment": "valor_cuota_mes",
    "paid_before_due": "pago_cuota",
    "installment_paid_pct": "porc_pago_cuota",
    "month_paid": "pago_mes",
    "month_paid_pct": "porc_pago_mes",
    "n_options": "cant_alter_posibles",
    "contacts": "rpc",
    "n_actions": "cant_gestiones",
    "n_agreements": "cant_acuerdo",
    "any_action": "cant_gestiones_binario",
    "any_agreement": "cant_acuerdo_binario",
    "any_promise_kept": "cant_promesas_cumplidas_binario",
    "option_applied": "marca_alt_apli",
    "option_reply": "marca_alternativa",
    "option_reply_orig": "marca_alternativa_orig",
    "applied_option": "alternativa_aplicada_agr",
    "applied_group": "marca_agrupada_rgo",
    "second_option": "alter_posible2_2",
    "third_option": "alter_posible3_2",
    # Payments
    "cutoff": "fecha_corte",
    "total_paid": "pago_total",
    "paid_pct": "porc_pago",
    "bank_adjustment": "ajustes_banco",
    "source_app": "aplicativo",
    "reported_status": "marca_pago",
    "first_paid_on": "fecha_pago_minima",
    "last_paid_on": "fecha_pago_maxima",
    # Profiles
    "ingestion_year": "year",
    "ingestion_month": "month",
    "doc_type": "cod_tipo_doc",
    "customer_type": "tipo_cli",
    "party_status": "ctrl_terc",
    "age": "edad_cli",
    "education": "nivel_academico",
    "profile_segment": "segm",
    "subsegment": "subsegm",
    "niche": "nicho",
    "office_region": "region_of",
    # Scores
    "score_cutoff": "fecha_corte",
    "batch": "lote",
    "p_pay": "prob_propension",
    "p_arrears": "prob_alrt_temprana",
    "p_cure": "prob_auto_cura",
}
