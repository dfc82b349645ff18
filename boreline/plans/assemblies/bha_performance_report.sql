-- uses: bha_report
SELECT * FROM bha_report
