"""End-to-end plans: the batch job, incremental mart upserts and the dashboard refresh."""
