"""Market basket analysis: association rules, frequent itemsets, affinity groups and centrality."""
