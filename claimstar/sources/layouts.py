"""Schemas of the input tables."""

from __future__ import annotations

CLOSURES = "claim_closures"
OPENINGS = "claim_openings"
PAYMENTS = "claim_payments"
REOPENINGS = "claim_reopenings"

# The raw columns of the four extracts, in the order the claims system sends them. All are strings.
EXTRACT_COLUMNS = {
    CLOSURES: """
        numesini codnatsi numpolice datesurv assuresp lieusini codeinte intermediaire assure
        immatriculation_assure date_ouverture date_cloture user_cloture codegara mnt_reserve mnt_reglement motif
    """.split(),
    OPENINGS: """
        codeinte intermadiaire ville_intermediaire sinistre sin_gs assure ville_assure immatriculation_assure
        marque_vehicule type_vehicule police date_effet_police date_fin_police usage_vehicule produit codnatsi
        nature_sin date_survenance datedecl datrecco date_creation_ouverture date_validation_ouverture
        user_creation_ouverture user_validation_ouverture date_cloture assuresp taux_resp_assure flag__hp canal
        lieusini ville_sinistre pays immatriculation_assure_1 ideconba lib_bareme fait_generateur
        cause_circonstance type_recours compagnie_adverse nbr_victime garanties codegara mnt_reglement_p
        mnt_reglement_h etape flagcica tele attestation cin type_sinistre_douteux decision_final_investigation
        montant_reserve_debut_p montant_reserve_debut_h montant_reserve_h montant_reserve_p usergest
        libe_dernier_acte date_dernier_acte mode_paiement_souhaite franchise dosscont motif_cloture
    """.split(),
    PAYMENTS: """
        codeinte intermadiaire ville_intermediaire sinistre commentaire police usage_vehicule codnatsi nature_sin
        date_survenance datedecl datrecco date_ouverture ouvert_par date_cloture assuresp taux_resp_assure
        flag__hp canal lieusini ville_sinistre pays immatriculation_assure ideconba lib_bareme fait_generateur
        cause_circonstance type_recours compagnie_adverse nbr_victime garanties etape codegara garantie rubrique
        mnt_reglement mode_paiement type_reglement nature_reglement datesais utilsais datevali utilvali datesign
        utilsign statut_reg statut_doss nom_bene
    """.split(),
    REOPENINGS: """
        numesini codnatsi numpolice datesurv assuresp lieusini codeinte intermediaire assure
        immatriculation_assure date_ouverture date_cloture date_reouverture user_reouverture codegara
        mnt_reserve mnt_reglement motif
    """.split(),
}

# Maps column names in the openings and payments extracts to their equivalents in closures and reopenings.
ALIASES = {
    "date_survenance": "datesurv",
    "date_creation_ouverture": "date_ouverture",
    "intermadiaire": "intermediaire",
    "police": "numpolice",
    "motif_cloture": "motif",
    "sinistre": "numesini",
}

FLAT_COLUMNS = [
    name for name in EXTRACT_COLUMNS[CLOSURES] if name not in ("numesini", "assuresp")
]
BRANCH_COLUMNS = "load_name numesini codegara datesurv date_ouverture date_cloture date_reouverture".split()


def _string_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    **{
        extract: f"row_id bigint, received_at timestamp_ntz, {_string_columns_ddl(columns)}"
        for extract, columns in EXTRACT_COLUMNS.items()
    },
    "claim_flat": f"file_name string, {_string_columns_ddl(FLAT_COLUMNS)}",
    "landing_files": "file_path string, received_at timestamp_ntz, file_text string",
    "workbook_rows": "workbook string, sheet_name string, row_no bigint, cells array<string>",
    "workbook_files": "workbook string, content binary",
    "branch_dates": f"row_id bigint, {_string_columns_ddl(BRANCH_COLUMNS)}",
    "stored_assure": "id bigint, nom_assure string, immatriculation string",
    "stored_date": "date_id bigint, date_valeur date",
    "stored_intermediaire": "id bigint, code_intermediaire string, nom_intermediaire string",
    "stored_police": "id bigint, numero_police string",
}


def header_name(column: str) -> str:
    """Return a column's header name in the source files."""
    return "USAGE" if column == "usage_vehicule" else column.upper()
