"""Index of the DuckDB SQL that restates jobs exactly, by job name."""

from cartlens.plans import features, monitoring, rules, streaming

ORACLE_SQL: dict[str, str] = {
    "cart_completion": rules.CART_COMPLETION_SQL,
    "purchase_frequency": features.PURCHASE_FREQUENCY_SQL,
    "basket_size_stats": features.BASKET_SIZE_STATS_SQL,
    "basket_matrix": features.BASKET_MATRIX_SQL,
    "user_item_matrix": features.USER_ITEM_MATRIX_SQL,
    "indexed_interactions": features.INDEXED_INTERACTIONS_SQL,
    "matrix_sparsity": features.MATRIX_SPARSITY_SQL,
    "cooccurrence": features.COOCCURRENCE_SQL,
    "product_features": features.PRODUCT_FEATURES_SQL,
    "transactions": features.TRANSACTIONS_SQL,
    "encode_transactions": features.ENCODE_TRANSACTIONS_SQL,
    "implicit_confidence": features.IMPLICIT_CONFIDENCE_SQL,
    "interactions_per_user": features.INTERACTIONS_PER_USER_SQL,
    "frequent_itemsets": rules.FREQUENT_ITEMSETS_SQL,
    "association_rules": rules.ASSOCIATION_RULES_SQL,
    "cross_sell_rules": rules.CROSS_SELL_RULES_SQL,
    "rule_summary": rules.RULE_SUMMARY_SQL,
    "top_antecedents": rules.TOP_ANTECEDENTS_SQL,
    "top_rules": rules.TOP_RULES_SQL,
    "rule_catalog_coverage": rules.RULE_CATALOG_COVERAGE_SQL,
    "favorite_product": rules.FAVORITE_PRODUCT_SQL,
    "user_rule_recommendations": rules.USER_RULE_RECOMMENDATIONS_SQL,
    "null_rate_matrix": monitoring.NULL_RATE_MATRIX_SQL,
    "artifact_health": monitoring.ARTIFACT_HEALTH_SQL,
    "ks_two_sample": monitoring.KS_TWO_SAMPLE_SQL,
    "basket_size_drift": monitoring.BASKET_SIZE_DRIFT_SQL,
    "population_stability": monitoring.POPULATION_STABILITY_SQL,
    "metric_thresholds": monitoring.METRIC_THRESHOLDS_SQL,
    "streaming_line_ingest": streaming.STREAMING_LINE_INGEST_SQL,
    "streaming_product_counts": streaming.STREAMING_PRODUCT_COUNTS_SQL,
    "incremental_history_merge": streaming.INCREMENTAL_HISTORY_MERGE_SQL,
    "rule_metric_distribution": rules.RULE_METRIC_DISTRIBUTION_SQL,
}
