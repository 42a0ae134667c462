SELECT DATE '2024-12-31' AS run_date, true AS wait_for_quarter_end
