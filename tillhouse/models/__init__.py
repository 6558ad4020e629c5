"""Models trained on the fact table. Results are deterministic regardless of input partitioning."""
