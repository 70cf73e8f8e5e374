SELECT * FROM position_summary
WHERE report_date = (SELECT max(report_date) FROM position_summary)
