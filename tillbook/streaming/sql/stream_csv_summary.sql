-- Streaming the files gives what the batch job gives.
SELECT * FROM ($daily_summary_job)
