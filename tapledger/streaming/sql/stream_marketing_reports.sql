FROM ${marketing_reports}
