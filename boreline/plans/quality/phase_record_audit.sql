WITH phases AS MATERIALIZED (
    SELECT row_number() OVER () AS id, idrecparent, dttmstartactual AS start_ts, dttmendactual AS end_ts, copies
    FROM (SELECT *, count(*) AS copies FROM job_phase WHERE idrecparent IS NOT NULL GROUP BY ALL)
), overlapping AS (
    SELECT a.id
    FROM phases a
    JOIN phases b USING (idrecparent)
    WHERE a.id <> b.id AND a.start_ts < a.end_ts AND b.start_ts < b.end_ts
      AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
)
SELECT idrecparent, idrecparent IN (SELECT idrec FROM well_job) AS job_known,
       sum(copies)::BIGINT AS row_count,
       count(*) AS phase_count,
       count(*) - count(start_ts) AS no_start_count,
       count(*) - count(end_ts) AS no_end_count,
       count(*) FILTER (end_ts < start_ts) AS reversed_count,
       count(*) FILTER (id IN (SELECT id FROM overlapping)) AS overlap_count
FROM phases
GROUP BY idrecparent
