-- Versions of each charge line with the change positions that opened and closed them.
WITH lines AS (
    SELECT line FROM charge_csv_lines WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')
), fields AS (
    SELECT line, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: nullif(CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1:] = '"'
                                     THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM lines
), records AS (
    SELECT DISTINCT f[1] AS patient_id,
           f[2] AS admiss_times,
           f[3] AS ledger_sn,
           f[4] AS detail_sn,
           f[5] AS occ_time,
           f[6] AS confirm_time,
           f[7] AS happen_date,
           f[8] AS charge_code,
           f[9] AS bill_item_code,
           f[10] AS audit_code,
           f[11] AS orig_price,
           f[12] AS charge_price,
           f[13] AS charge_amount,
           f[14] AS charge_group,
           f[15] AS apply_opera,
           f[16] AS confirm_opera,
           f[17] AS charge_status,
           f[18] AS infant_flag,
           f[19] AS self_flag,
           f[20] AS separate_flag,
           f[21] AS suprice_flag,
           f[22] AS drug_flag,
           f[23] AS emergency_flag,
           f[24] AS ope_flag,
           f[25] AS apply_status,
           f[26] AS pay_self,
           f[27] AS serial,
           f[28] AS ward_sn,
           f[29] AS dept_sn,
           f[30] AS order_no,
           f[31] AS exec_unit,
           f[32] AS group_no,
           f[33] AS page_no,
           f[34] AS page_type,
           f[35] AS report_date,
           f[36] AS adt_dept_no,
           f[37] AS back_flag,
           f[38] AS orig_dept,
           f[39] AS orig_ward,
           f[40] AS cash_date,
           f[41] AS account_date,
           f[42] AS doctor_code,
           f[43] AS samp_barcode,
           f[44] AS occ_page_no,
           f[45] AS fit_flag,
           f[46] AS samp_type,
           f[47] AS samp_id,
           f[48] AS charge_fee,
           f[49] AS parent_detail_sn,
           f[50] AS parent_page_no,
           f[51] AS exec_opid,
           f[52] AS exec_time,
           f[53] AS exec_status,
           f[54] AS apply_doctor,
           f[55] AS flag,
           f[56] AS buy_price,
           f[57] AS dt
    FROM fields WHERE len(f) = 57
), loaded AS (
    SELECT * FROM records WHERE detail_sn NOT IN (
        SELECT detail_sn FROM records WHERE detail_sn IS NOT NULL GROUP BY detail_sn HAVING count(*) > 1)
    AND (detail_sn IS NOT NULL OR (SELECT count(*) FROM records WHERE detail_sn IS NULL) = 1)
), msgs AS (
    SELECT topic, "partition", "offset", first(value) AS value FROM change_messages GROUP BY ALL
), events AS (
    SELECT *, json_extract_string(value, '$.op') AS op,
           json_extract_string(value, '$.source.commit_lsn') AS commit_lsn,
           json_extract_string(value, '$.source.change_lsn') AS change_lsn,
           json_extract_string(value, '$.before.detail_sn') AS before_key,
           json_extract_string(value, '$.after.detail_sn') AS after_key
    FROM msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), valid AS (
    SELECT * FROM events
    WHERE op IN ('c', 'u', 'r', 'd') AND (CASE WHEN op = 'd' THEN before_key ELSE after_key END) IS NOT NULL
), effects AS (
    SELECT after_key AS key, commit_lsn, change_lsn, "partition", "offset", false AS deleted,
           json_extract_string(value, '$.after.patient_id') AS patient_id,
           json_extract_string(value, '$.after.admiss_times') AS admiss_times,
           json_extract_string(value, '$.after.ledger_sn') AS ledger_sn,
           json_extract_string(value, '$.after.detail_sn') AS detail_sn,
           json_extract_string(value, '$.after.occ_time') AS occ_time,
           json_extract_string(value, '$.after.confirm_time') AS confirm_time,
           json_extract_string(value, '$.after.happen_date') AS happen_date,
           json_extract_string(value, '$.after.charge_code') AS charge_code,
           json_extract_string(value, '$.after.bill_item_code') AS bill_item_code,
           json_extract_string(value, '$.after.audit_code') AS audit_code,
           json_extract_string(value, '$.after.orig_price') AS orig_price,
           json_extract_string(value, '$.after.charge_price') AS charge_price,
           json_extract_string(value, '$.after.charge_amount') AS charge_amount,
           json_extract_string(value, '$.after.charge_group') AS charge_group,
           json_extract_string(value, '$.after.apply_opera') AS apply_opera,
           json_extract_string(value, '$.after.confirm_opera') AS confirm_opera,
           json_extract_string(value, '$.after.charge_status') AS charge_status,
           json_extract_string(value, '$.after.infant_flag') AS infant_flag,
           json_extract_string(value, '$.after.self_flag') AS self_flag,
           json_extract_string(value, '$.after.separate_flag') AS separate_flag,
           json_extract_string(value, '$.after.suprice_flag') AS suprice_flag,
           json_extract_string(value, '$.after.drug_flag') AS drug_flag,
           json_extract_string(value, '$.after.emergency_flag') AS emergency_flag,
           json_extract_string(value, '$.after.ope_flag') AS ope_flag,
           json_extract_string(value, '$.after.apply_status') AS apply_status,
           json_extract_string(value, '$.after.pay_self') AS pay_self,
           json_extract_string(value, '$.after.serial') AS serial,
           json_extract_string(value, '$.after.ward_sn') AS ward_sn,
           json_extract_string(value, '$.after.dept_sn') AS dept_sn,
           json_extract_string(value, '$.after.order_no') AS order_no,
           json_extract_string(value, '$.after.exec_unit') AS exec_unit,
           json_extract_string(value, '$.after.group_no') AS group_no,
           json_extract_string(value, '$.after.page_no') AS page_no,
           json_extract_string(value, '$.after.page_type') AS page_type,
           json_extract_string(value, '$.after.report_date') AS report_date,
           json_extract_string(value, '$.after.adt_dept_no') AS adt_dept_no,
           json_extract_string(value, '$.after.back_flag') AS back_flag,
           json_extract_string(value, '$.after.orig_dept') AS orig_dept,
           json_extract_string(value, '$.after.orig_ward') AS orig_ward,
           json_extract_string(value, '$.after.cash_date') AS cash_date,
           json_extract_string(value, '$.after.account_date') AS account_date,
           json_extract_string(value, '$.after.doctor_code') AS doctor_code,
           json_extract_string(value, '$.after.samp_barcode') AS samp_barcode,
           json_extract_string(value, '$.after.occ_page_no') AS occ_page_no,
           json_extract_string(value, '$.after.fit_flag') AS fit_flag,
           json_extract_string(value, '$.after.samp_type') AS samp_type,
           json_extract_string(value, '$.after.samp_id') AS samp_id,
           json_extract_string(value, '$.after.charge_fee') AS charge_fee,
           json_extract_string(value, '$.after.parent_detail_sn') AS parent_detail_sn,
           json_extract_string(value, '$.after.parent_page_no') AS parent_page_no,
           json_extract_string(value, '$.after.exec_opid') AS exec_opid,
           json_extract_string(value, '$.after.exec_time') AS exec_time,
           json_extract_string(value, '$.after.exec_status') AS exec_status,
           json_extract_string(value, '$.after.apply_doctor') AS apply_doctor,
           json_extract_string(value, '$.after.flag') AS flag,
           json_extract_string(value, '$.after.buy_price') AS buy_price,
           json_extract_string(value, '$.after.dt') AS dt
    FROM valid WHERE op IN ('c', 'u', 'r')
    UNION ALL
    SELECT before_key, commit_lsn, change_lsn, "partition", "offset", true, NULL AS patient_id, NULL AS admiss_times, NULL AS ledger_sn, NULL AS detail_sn, NULL AS occ_time, NULL AS confirm_time, NULL AS happen_date, NULL AS charge_code, NULL AS bill_item_code, NULL AS audit_code, NULL AS orig_price, NULL AS charge_price, NULL AS charge_amount, NULL AS charge_group, NULL AS apply_opera, NULL AS confirm_opera, NULL AS charge_status, NULL AS infant_flag, NULL AS self_flag, NULL AS separate_flag, NULL AS suprice_flag, NULL AS drug_flag, NULL AS emergency_flag, NULL AS ope_flag, NULL AS apply_status, NULL AS pay_self, NULL AS serial, NULL AS ward_sn, NULL AS dept_sn, NULL AS order_no, NULL AS exec_unit, NULL AS group_no, NULL AS page_no, NULL AS page_type, NULL AS report_date, NULL AS adt_dept_no, NULL AS back_flag, NULL AS orig_dept, NULL AS orig_ward, NULL AS cash_date, NULL AS account_date, NULL AS doctor_code, NULL AS samp_barcode, NULL AS occ_page_no, NULL AS fit_flag, NULL AS samp_type, NULL AS samp_id, NULL AS charge_fee, NULL AS parent_detail_sn, NULL AS parent_page_no, NULL AS exec_opid, NULL AS exec_time, NULL AS exec_status, NULL AS apply_doctor, NULL AS flag, NULL AS buy_price, NULL AS dt
    FROM valid WHERE op = 'd' OR (op = 'u' AND before_key IS NOT NULL AND before_key != after_key)
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY commit_lsn DESC NULLS LAST,
                                     change_lsn DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
        FROM effects) WHERE rn = 1
), replica AS (
    SELECT patient_id, admiss_times, ledger_sn, detail_sn, occ_time, confirm_time, happen_date, charge_code, bill_item_code, audit_code, orig_price, charge_price, charge_amount, charge_group, apply_opera, confirm_opera, charge_status, infant_flag, self_flag, separate_flag, suprice_flag, drug_flag, emergency_flag, ope_flag, apply_status, pay_self, serial, ward_sn, dept_sn, order_no, exec_unit, group_no, page_no, page_type, report_date, adt_dept_no, back_flag, orig_dept, orig_ward, cash_date, account_date, doctor_code, samp_barcode, occ_page_no, fit_flag, samp_type, samp_id, charge_fee, parent_detail_sn, parent_page_no, exec_opid, exec_time, exec_status, apply_doctor, flag, buy_price, dt FROM loaded WHERE detail_sn NOT IN (SELECT key FROM last)
    UNION ALL
    SELECT patient_id, admiss_times, ledger_sn, detail_sn, occ_time, confirm_time, happen_date, charge_code, bill_item_code, audit_code, orig_price, charge_price, charge_amount, charge_group, apply_opera, confirm_opera, charge_status, infant_flag, self_flag, separate_flag, suprice_flag, drug_flag, emergency_flag, ope_flag, apply_status, pay_self, serial, ward_sn, dept_sn, order_no, exec_unit, group_no, page_no, page_type, report_date, adt_dept_no, back_flag, orig_dept, orig_ward, cash_date, account_date, doctor_code, samp_barcode, occ_page_no, fit_flag, samp_type, samp_id, charge_fee, parent_detail_sn, parent_page_no, exec_opid, exec_time, exec_status, apply_doctor, flag, buy_price, dt FROM last WHERE NOT deleted
),
steps AS (
    SELECT detail_sn AS key, 0 AS phase, NULL AS commit_lsn, NULL AS change_lsn, NULL AS "partition", NULL AS "offset",
           false AS deleted, charge_status, charge_amount, charge_price, ward_sn
    FROM loaded
    UNION ALL
    SELECT key, 1, commit_lsn, change_lsn, "partition", "offset", deleted, charge_status, charge_amount, charge_price, ward_sn
    FROM effects
), ordered AS (
    SELECT *, lead(change_lsn) OVER w AS valid_to_lsn, lead(phase) OVER w IS NULL AS is_last
    FROM steps WINDOW w AS (PARTITION BY key ORDER BY phase, commit_lsn NULLS FIRST, change_lsn NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST)
)
SELECT key AS detail_sn, change_lsn AS valid_from_lsn, valid_to_lsn, is_last AS is_current,
       charge_status, charge_amount, charge_price, ward_sn
FROM ordered WHERE NOT deleted
