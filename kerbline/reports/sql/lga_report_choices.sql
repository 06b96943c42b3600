SELECT lga_name, report_year FROM area_report
