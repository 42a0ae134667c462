SELECT DATE '2024-12-31' AS run_date, false AS wait_for_quarter_end
