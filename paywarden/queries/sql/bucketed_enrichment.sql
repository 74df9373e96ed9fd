FROM transaction_enrichment
