WITH projection AS ${projection_job_sequence}
FROM ${both_reports}
