"""Reports and audits computed from transactions, messages and delivery logs."""
