"""Fixed vocabularies of the utility's source data.

Values here must match the names used in the source files and dashboards, so they
are written out literally.
"""

from __future__ import annotations

# The nine standard smart-meter anomaly categories, as displayed.
CATEGORIES: tuple[str, ...] = (
    "ASYMMETRIC POWER BY INSTANT",
    "INCORRECT PHASE BY INSTANT",
    "OVER CURRENT BY INSTANT",
    "OVER VOLTAGE BY INSTANT",
    "REVERSAL BY INSTANT",
    "TIME DIFFERENCE - INSTANT",
    "UNBALANCE CURRENT BY INSTANT",
    "UNDER VOLTAGE BY INSTANT",
    "VOLTAGE DIP - INSTANT",
)


def category_column_name(category: str) -> str:
    """Column name of a category in pivoted tables: ' - ' and blanks become '_'."""
    return category.replace(" - ", "_").replace(" ", "_")


# Numeric measures of a meter reading used as statistical features.
READING_FEATURES: tuple[str, ...] = (
    "POWER",
    "VOLTAGE_L1",
    "VOLTAGE_L2",
    "VOLTAGE_L3",
    "CURRENT_L1",
    "CURRENT_L2",
    "CURRENT_L3",
    "CURRENT_N",
    "POWER_FACTOR_TOTAL",
    "ACTIVE_POWER_L1",
    "ACTIVE_POWER_L2",
    "ACTIVE_POWER_L3",
)

# Inspection outcome labels.
STATUS_NORMAL = "NORMAL"
STATUS_FINDING = "TEMUAN"
STATUS_NOT_INSPECTED = "BELUM"
INSPECTED = "SUDAH_PERIKSA"
NOT_INSPECTED = "BELUM_PERIKSA"

# Coordinate boxes: the wide box accepted when parsing source files, and the
# utility's operating area used when placing customers on a map.
WIDE_BOX = {"lat": (-11.0, 7.0), "lon": (95.0, 141.0)}
OPERATING_AREA = {"lat": (-6.6, -3.7), "lon": (103.0, 106.5)}

# Words that mean "no coordinate" in coordinate text (compared upper-cased).
NULL_COORDINATE_WORDS: tuple[str, ...] = ("", "NULL", "NONE", "NAN", "-", "N/A")

# DLPD values of an inspection that do not count as a finding (trimmed, upper).
NON_FINDING_DLPD: tuple[str, ...] = ("", "0", "NAN", "NONE", "NORMAL")

# Logical dataset names of the five physical facts.
DS_READINGS = "suspect_anev"
DS_POSTPAID = "dlpd_pascabayar"
DS_PREPAID = "dlpd_prabayar"
DS_INSPECTIONS = "pengecekan"
DS_LOCATIONS = "customer_location"

# Indonesian month names for display labels (January .. December).
MONTH_NAMES: tuple[str, ...] = (
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
)

# Required columns of the four registered source schemas, as the source headers
# name them. File classification measures header overlap against these lists.
POSTPAID_REQUIRED: tuple[str, ...] = (
    "THBLREK", "IDPEL", "NAMA", "ALAMAT", "NOBANG", "KETNOBANG", "RT",
    "NODLMRT", "KETNODLMRT", "RW", "KODEPOS", "KDGARDU", "NAMAGARDU",
    "KDDK", "UNITAP", "UNITUP", "TARIF", "KDPT", "KDPT_2", "DAYA",
    "KDPROSESKLP", "POSTINGBILLING", "MSG", "RPPTL", "RPTB", "RPPPN",
    "RPBPJU", "RPBPTRAFO", "RPSEWATRAFO", "RPSEWAKAP", "RPANGSA",
    "RPANGSB", "RPANGSC", "RPMAT", "RPPLN", "RPTAG", "RPBK1", "RPBK2",
    "RPBK3", "RPLWBP", "RPWBP", "RPBLOK3", "RPKVARH", "KWHLWBP",
    "KWHWBP", "BLOK3", "SLALWBP", "SAHLWBP_CABUT", "SLALWBP_PASANG",
    "SAHLWBP", "SLAWBP", "SAHWBP_CABUT", "SLAWBP_PASANG", "SAHWBP",
    "SLAKVARH", "SAHKVARH_CABUT", "SLAKVARH_PASANG", "SAHKVARH",
    "SAHLWBP_EXP", "SAHWBP_EXP", "SAHKVARH_EXP", "SAHLWBP_CABUT_EXP",
    "SLALWBP_PASANG_EXP", "SAHWBP_CABUT_EXP", "SLAWBP_PASANG_EXP",
    "SAHKVARH_CABUT_EXP", "SLAKVARH_PASANG_EXP", "PEMKWH", "JAMNYALA",
    "PEMKVARH", "KELBKVARH", "DAYAMAKS", "DAYAMAX_WBP", "PEMDA",
    "KOGOL", "SUBKOGOL", "FAKM", "FAKMKVARH", "TGLCABUTPASANG", "DLPD",
    "DLPD_LM", "DLPD_FKM", "DLPD_KVARH", "DLPD_3BLN", "DLPD_JNSMUTASI",
    "DLPD_TGLBACA", "ALASAN_KOREKSI", "JAMNYALA600", "JAMNYALA400", "89",
)

PREPAID_REQUIRED: tuple[str, ...] = (
    "IDPEL", "THBL", "UNITUP", "NOMOR_METER", "UNITUPI", "UNITAP",
    "DAYA", "TARIF", "KRITERIA", "NAMA", "ALAMAT", "KODE_GARDU",
    "NO_TIANG", "KDDK", "KOORDINAT_X", "KOORDINAT_Y", "MEREK_METER",
    "THN_BUAT_METER", "KRN", "TGLPASANG_KWH", "JENIS_MK", "JML_P2TL",
    "BELI_TOKEN_AKHIR", "USER_PETUGAS_CT", "NAMA_PETUGAS_CT", "JML_CT",
    "DLPD", "KETERANGAN", "STATUS_PERIKSA",
)

INSPECTION_REQUIRED: tuple[str, ...] = (
    "NO", "ID_P2TL", "IDPEL", "NAMA", "TARIF", "DAYA", "GARDU", "TIANG",
    "LATITUDE", "LONGITUDE", "SESUAI_MERK", "MERK_METER", "STAND_LWBP",
    "STAND_WBP", "STAND_KVARH", "KODE_PESAN", "UPDATE_STATUS",
    "PERUNTUKAN", "CATATAN", "PEMUTUSAN", "KWH_TS", "WAKTU_PERIKSA",
    "REGU", "SUMBER", "DLPD", "SUB_DLPD", "MATERIAL_KWH", "JENISLAYANAN",
    "JENISPENGUKURAN", "NOMOR_METER", "TEGANGAN_METER", "ARUS_METER",
    "KONSTANTA_METER", "WAKTU_METER", "MATERIAL_MCB", "MATERIAL_BOX",
    "TEGANGAN_R_N", "TEGANGAN_S_N", "TEGANGAN_T_N", "TEGANGAN_R_S",
    "TEGANGAN_S_T", "TEGANGAN_T_R", "BEBAN_PRIMER_R", "BEBAN_PRIMER_S",
    "BEBAN_PRIMER_T", "BEBAN_SEKUNDER_R", "BEBAN_SEKUNDER_S",
    "BEBAN_SEKUNDER_T", "COS_BEBAN_R", "COS_BEBAN_S", "BULAN", "DEVIASI",
    "ARUS_CT_PRIMER_R", "ARUS_CT_PRIMER_S", "ARUS_CT_PRIMER_T",
    "ARUS_CT_SEKUNDER_R", "ARUS_CT_SEKUNDER_S", "ARUS_CT_SEKUNDER_T",
    "RUPIAH_TS", "RUPIAH_KWH", "UNIT ULP", "STATUS_KWH", "NOMOR_BA",
    "MATERIAL_CTPT", "GANTI_MATERIAL", "DURASI_PERIKSA",
    "TRAFO_ARUS_KWH", "TRAFO_TEGANGAN_KWH", "FAKTOR_KALI_KWH", "FX_KWH",
    "FX_KVARH", "FX_PRIMER", "FX_SEKUNDER", "KVA", "N_KWH", "N_KVARH",
    "T_KWH", "T_KVARH", "C_KWH", "C_KVARH", "IRT_PRIMER", "IRT_SEKUNDER",
    "COS_IRT", "KWH_P1", "KVARH_P1", "KW_PRIMER", "FAKTOR_KALI_KWH_R",
    "DEVIASI_CT_R", "DEVIASI_CT_S", "DEVIASI_CT_T", "IRT_PRIMER_CT",
    "IRT_SEKUNDER_CT", "FAKTOR_KALI_KWH_IRT", "DEVIASI_CT",
    "UNIT UP3", "UNIT UID", "NIK_PELANGGAN", "MSISDN_PELANGGAN",
    "TS_AP2T", "NO_AGENDA", "TANGGAL_SPH", "TINDAKLANJUT_PEMERIKSAAN",
    "USERNAME", "NAMA_PETUGAS", "CEK",
)

READINGS_REQUIRED: tuple[str, ...] = (
    "READ_DATE", "LOCATION_CODE", "LOCATION_NAME", "UNITUPI", "UNITAP",
    "UNITUP", "TARIFF", "POWER", "SUSPECT_NAME",
    "VOLTAGE_L1", "VOLTAGE_L2", "VOLTAGE_L3",
    "VOLTAGE_ANGLE_CONV_L1", "VOLTAGE_ANGLE_CONV_L2", "VOLTAGE_ANGLE_CONV_L3",
    "CURRENT_L1", "CURRENT_L2", "CURRENT_L3", "CURRENT_N",
    "CURRENT_ANGLE_L1", "CURRENT_ANGLE_L2", "CURRENT_ANGLE_L3",
    "POWER_FACTOR_L1", "POWER_FACTOR_L2", "POWER_FACTOR_L3", "POWER_FACTOR_TOTAL",
    "ACTIVE_POWER_L1", "ACTIVE_POWER_L2", "ACTIVE_POWER_L3",
)

# Registered source schemas in matching order (ties go to the earlier one).
SOURCE_REGISTRY: tuple[tuple[str, tuple[str, ...]], ...] = (
    (DS_POSTPAID, POSTPAID_REQUIRED),
    (DS_PREPAID, PREPAID_REQUIRED),
    (DS_INSPECTIONS, INSPECTION_REQUIRED),
    (DS_READINGS, READINGS_REQUIRED),
)

# Loose upload requirements per detected dataset (header names, upper case).
LOOSE_REQUIRED: dict[str, tuple[str, ...]] = {
    "ANEV": ("LOCATION_CODE", "READ_DATE", "SUSPECT_NAME"),
    "DLPD_PASCABAYAR": ("IDPEL", "THBLREK", "DLPD"),
    "DLPD_PRABAYAR": ("IDPEL", "THBL"),
    "PENGECEKAN": ("IDPEL", "NAMA"),
    "CUSTOMER_LOCATION": ("IDPEL",),
}
