-- Each target row's comment taken from the source row at position max(id % n - 1, 0).
WITH source AS (
    SELECT row_number() OVER (ORDER BY note_id) - 1 AS pos, dis_diag_comment FROM diag_notes
), n AS (SELECT count(*) AS n FROM diag_notes)
SELECT t.id, t.patient_id, s.dis_diag_comment
FROM diag_targets t CROSS JOIN n LEFT JOIN source s ON s.pos = greatest(t.id % n.n - 1, 0)
