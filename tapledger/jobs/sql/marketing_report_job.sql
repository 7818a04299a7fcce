WITH projection AS ${projection_job_interval}
FROM ${both_reports}
