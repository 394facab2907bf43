-- round_and_bin: expected result of the job of the same name, computed from the raw tables.
SELECT DISTINCT sty_tms, round_even(sty_tms * 10, 0) / 10 AS round1, round_even(sty_tms * 100, 0) / 100 AS round2,
       CAST(ceil(sty_tms) AS BIGINT) AS bin
FROM app_log WHERE sty_tms IS NOT NULL
