"""The quality gate, constraint checks, and audits of deliveries, staging and the warehouse."""
