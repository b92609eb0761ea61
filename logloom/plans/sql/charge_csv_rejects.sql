-- CSV lines that are not loaded: wrong field count, or a key shared with a different record.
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
),
clashing AS (SELECT detail_sn FROM records GROUP BY detail_sn HAVING count(*) > 1),
parsed AS (SELECT line, f, f[4] AS key FROM fields)
SELECT line, 'field_count' AS reason FROM parsed WHERE len(f) != 57
UNION ALL
SELECT line, 'duplicate_key' FROM parsed WHERE len(f) = 57 AND key IN (SELECT detail_sn FROM clashing)
UNION ALL
SELECT line, 'duplicate_key' FROM parsed WHERE len(f) = 57 AND key IS NULL AND (SELECT count(*) FROM records WHERE detail_sn IS NULL) > 1
