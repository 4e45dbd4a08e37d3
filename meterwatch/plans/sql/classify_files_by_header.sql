WITH reg AS (
    SELECT 0 AS k, 'dlpd_pascabayar' AS name, ['89', 'ALAMAT', 'ALASAN_KOREKSI', 'BLOK3', 'DAYA', 'DAYAMAKS', 'DAYAMAX_WBP', 'DLPD', 'DLPD_3BLN', 'DLPD_FKM', 'DLPD_JNSMUTASI', 'DLPD_KVARH', 'DLPD_LM', 'DLPD_TGLBACA', 'FAKM', 'FAKMKVARH', 'IDPEL', 'JAMNYALA', 'JAMNYALA400', 'JAMNYALA600', 'KDDK', 'KDGARDU', 'KDPROSESKLP', 'KDPT', 'KDPT_2', 'KELBKVARH', 'KETNOBANG', 'KETNODLMRT', 'KODEPOS', 'KOGOL', 'KWHLWBP', 'KWHWBP', 'MSG', 'NAMA', 'NAMAGARDU', 'NOBANG', 'NODLMRT', 'PEMDA', 'PEMKVARH', 'PEMKWH', 'POSTINGBILLING', 'RPANGSA', 'RPANGSB', 'RPANGSC', 'RPBK1', 'RPBK2', 'RPBK3', 'RPBLOK3', 'RPBPJU', 'RPBPTRAFO', 'RPKVARH', 'RPLWBP', 'RPMAT', 'RPPLN', 'RPPPN', 'RPPTL', 'RPSEWAKAP', 'RPSEWATRAFO', 'RPTAG', 'RPTB', 'RPWBP', 'RT', 'RW', 'SAHKVARH', 'SAHKVARH_CABUT', 'SAHKVARH_CABUT_EXP', 'SAHKVARH_EXP', 'SAHLWBP', 'SAHLWBP_CABUT', 'SAHLWBP_CABUT_EXP', 'SAHLWBP_EXP', 'SAHWBP', 'SAHWBP_CABUT', 'SAHWBP_CABUT_EXP', 'SAHWBP_EXP', 'SLAKVARH', 'SLAKVARH_PASANG', 'SLAKVARH_PASANG_EXP', 'SLALWBP', 'SLALWBP_PASANG', 'SLALWBP_PASANG_EXP', 'SLAWBP', 'SLAWBP_PASANG', 'SLAWBP_PASANG_EXP', 'SUBKOGOL', 'TARIF', 'TGLCABUTPASANG', 'THBLREK', 'UNITAP', 'UNITUP'] AS req
    UNION ALL
    SELECT 1 AS k, 'dlpd_prabayar' AS name, ['ALAMAT', 'BELI_TOKEN_AKHIR', 'DAYA', 'DLPD', 'IDPEL', 'JENIS_MK', 'JML_CT', 'JML_P2TL', 'KDDK', 'KETERANGAN', 'KODE_GARDU', 'KOORDINAT_X', 'KOORDINAT_Y', 'KRITERIA', 'KRN', 'MEREK_METER', 'NAMA', 'NAMA_PETUGAS_CT', 'NOMOR_METER', 'NO_TIANG', 'STATUS_PERIKSA', 'TARIF', 'TGLPASANG_KWH', 'THBL', 'THN_BUAT_METER', 'UNITAP', 'UNITUP', 'UNITUPI', 'USER_PETUGAS_CT'] AS req
    UNION ALL
    SELECT 2 AS k, 'pengecekan' AS name, ['ARUS_CT_PRIMER_R', 'ARUS_CT_PRIMER_S', 'ARUS_CT_PRIMER_T', 'ARUS_CT_SEKUNDER_R', 'ARUS_CT_SEKUNDER_S', 'ARUS_CT_SEKUNDER_T', 'ARUS_METER', 'BEBAN_PRIMER_R', 'BEBAN_PRIMER_S', 'BEBAN_PRIMER_T', 'BEBAN_SEKUNDER_R', 'BEBAN_SEKUNDER_S', 'BEBAN_SEKUNDER_T', 'BULAN', 'CATATAN', 'CEK', 'COS_BEBAN_R', 'COS_BEBAN_S', 'COS_IRT', 'C_KVARH', 'C_KWH', 'DAYA', 'DEVIASI', 'DEVIASI_CT', 'DEVIASI_CT_R', 'DEVIASI_CT_S', 'DEVIASI_CT_T', 'DLPD', 'DURASI_PERIKSA', 'FAKTOR_KALI_KWH', 'FAKTOR_KALI_KWH_IRT', 'FAKTOR_KALI_KWH_R', 'FX_KVARH', 'FX_KWH', 'FX_PRIMER', 'FX_SEKUNDER', 'GANTI_MATERIAL', 'GARDU', 'IDPEL', 'ID_P2TL', 'IRT_PRIMER', 'IRT_PRIMER_CT', 'IRT_SEKUNDER', 'IRT_SEKUNDER_CT', 'JENISLAYANAN', 'JENISPENGUKURAN', 'KODE_PESAN', 'KONSTANTA_METER', 'KVA', 'KVARH_P1', 'KWH_P1', 'KWH_TS', 'KW_PRIMER', 'LATITUDE', 'LONGITUDE', 'MATERIAL_BOX', 'MATERIAL_CTPT', 'MATERIAL_KWH', 'MATERIAL_MCB', 'MERK_METER', 'MSISDN_PELANGGAN', 'NAMA', 'NAMA_PETUGAS', 'NIK_PELANGGAN', 'NO', 'NOMOR_BA', 'NOMOR_METER', 'NO_AGENDA', 'N_KVARH', 'N_KWH', 'PEMUTUSAN', 'PERUNTUKAN', 'REGU', 'RUPIAH_KWH', 'RUPIAH_TS', 'SESUAI_MERK', 'STAND_KVARH', 'STAND_LWBP', 'STAND_WBP', 'STATUS_KWH', 'SUB_DLPD', 'SUMBER', 'TANGGAL_SPH', 'TARIF', 'TEGANGAN_METER', 'TEGANGAN_R_N', 'TEGANGAN_R_S', 'TEGANGAN_S_N', 'TEGANGAN_S_T', 'TEGANGAN_T_N', 'TEGANGAN_T_R', 'TIANG', 'TINDAKLANJUT_PEMERIKSAAN', 'TRAFO_ARUS_KWH', 'TRAFO_TEGANGAN_KWH', 'TS_AP2T', 'T_KVARH', 'T_KWH', 'UNIT_UID', 'UNIT_ULP', 'UNIT_UP3', 'UPDATE_STATUS', 'USERNAME', 'WAKTU_METER', 'WAKTU_PERIKSA'] AS req
    UNION ALL
    SELECT 3 AS k, 'suspect_anev' AS name, ['ACTIVE_POWER_L1', 'ACTIVE_POWER_L2', 'ACTIVE_POWER_L3', 'CURRENT_ANGLE_L1', 'CURRENT_ANGLE_L2', 'CURRENT_ANGLE_L3', 'CURRENT_L1', 'CURRENT_L2', 'CURRENT_L3', 'CURRENT_N', 'LOCATION_CODE', 'LOCATION_NAME', 'POWER', 'POWER_FACTOR_L1', 'POWER_FACTOR_L2', 'POWER_FACTOR_L3', 'POWER_FACTOR_TOTAL', 'READ_DATE', 'SUSPECT_NAME', 'TARIFF', 'UNITAP', 'UNITUP', 'UNITUPI', 'VOLTAGE_ANGLE_CONV_L1', 'VOLTAGE_ANGLE_CONV_L2', 'VOLTAGE_ANGLE_CONV_L3', 'VOLTAGE_L1', 'VOLTAGE_L2', 'VOLTAGE_L3'] AS req
),
h AS (
    SELECT FILE_ID, FILE_NAME, HEADER_ROW,
        list_distinct(list_transform(CELLS, lambda c: regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            upper(trim(c)), '\s+', '_', 'g'), '[^A-Z0-9_]', '', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g'))) AS std
    FROM headers
),
s AS (
    SELECT FILE_ID, k, name, len(list_intersect(std, req)) / len(req) AS overlap
    FROM h, reg WHERE HEADER_ROW IS NOT NULL
),
best AS (SELECT FILE_ID, arg_min(name, (-overlap, k)) AS name, max(overlap) AS overlap FROM s GROUP BY FILE_ID)
SELECT h.FILE_ID, h.FILE_NAME, CAST(h.HEADER_ROW AS INTEGER) AS HEADER_ROW,
       CASE WHEN best.overlap >= 0.7 THEN best.name END AS SOURCE, best.overlap AS OVERLAP
FROM h LEFT JOIN best USING (FILE_ID)
