"""Finance and operations audits that detect anomalies in valid records."""
