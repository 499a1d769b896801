"""Canonical column names and the column mappings of each known source system."""

from collections.abc import Mapping
from dataclasses import dataclass

# Header names of the five known source systems: one column per system, and one row for each of the
# 52 export columns, in canonical order. The hospital_a names are the canonical ones.
_HEADER_NAMES = """
    hospital_a             hospital_b            hospital_c             hospital_d             hospital_e
    visit_id               appointment_id        record_id              encounter_id           case_id
    visit_date             appointment_date      visit_timestamp        encounter_date         case_date
    hospital_id            clinic_code           facility_id            branch_id              center_id
    hospital_name          clinic_name           facility_name          branch_name            center_name
    hospital_address       clinic_address        facility_address       branch_address         center_address
    hospital_phone         clinic_phone          facility_phone         branch_phone           center_phone
    hospital_email         clinic_email          facility_email         branch_email           center_email
    pet_id                 animal_id             patient_id             pet_identifier         pet_code
    pet_name               animal_name           patient_name           pet_full_name          pet_nickname
    species                animal_type           patient_species        species_name           species_category
    breed                  animal_breed          patient_breed          breed_name             breed_category
    gender                 sex                   patient_gender         gender_code            sex_code
    birth_date             dob                   patient_dob            birth_dt               date_of_birth
    weight_kg              weight                body_weight            weight_in_kg           current_weight
    microchip_number       chip_no               rfid_number            microchip_id           rfid_tag
    owner_id               customer_id           owner_ref              owner_identifier       guardian_id
    owner_first_name       customer_first_name   client_first_name      owner_first            guardian_first_name
    owner_last_name        customer_last_name    client_last_name       owner_last             guardian_last_name
    owner_gender           customer_gender       client_gender          owner_gender           guardian_gender
    owner_dob              customer_dob          client_dob             owner_birth_date       guardian_dob
    owner_phone            contact_number        client_mobile          phone_number           guardian_contact
    owner_email            email_address         client_email           email                  guardian_email
    owner_address          customer_address      client_address         street                 guardian_address
    owner_city             customer_city         client_city            city                   guardian_city
    owner_state            customer_state        client_state           state                  guardian_state
    doctor_id              vet_id                physician_id           doctor_identifier      staff_id
    doctor_first_name      vet_first_name        physician_first_name   doctor_first           staff_first_name
    doctor_last_name       vet_last_name         physician_last_name    doctor_last            staff_last_name
    doctor_gender          vet_gender            physician_gender       doctor_gender          staff_gender
    doctor_dob             vet_dob               physician_dob          doctor_birth_date      staff_dob
    doctor_phone           vet_contact_number    physician_mobile       doctor_phone_number    staff_contact
    doctor_email           vet_email_address     physician_email        doctor_email           staff_email
    doctor_address         vet_address           physician_address      doctor_street          staff_address
    doctor_city            vet_city              physician_city         doctor_city            staff_city
    doctor_state           vet_state             physician_state        doctor_state           staff_state
    doctor_specialization  speciality            physician_speciality   specialization         staff_role
    appointment_type       appointment_category  visit_type             encounter_type         case_type
    diagnosis_code         disease_code          condition_code         procedure_code         diagnosis_id
    diagnosis_description  disease_desc          condition_description  procedure_description  diagnosis_text
    treatment_id           procedure_id          therapy_id             treatment_ref          care_plan_id
    treatment_name         procedure_name        therapy_name           treatment_desc         care_plan
    medication_name        medicine              drug_name              prescribed_medication  medication
    dosage                 medicine_dose         drug_dosage            prescribed_dosage      dosage
    invoice_id             bill_id               invoice_ref            invoice_number         charge_id
    invoice_amount         bill_amount           invoice_total          gross_amount           total_charge
    tax_amount             gst_amount            tax_total              tax_amount             tax_charge
    discount_amount        discount              discount_total         discount_amount        discount_charge
    payment_method         pay_mode              payment_type           payment_method         settlement_mode
    payment_status         payment_flag          payment_state          payment_status         settlement_status
    insurance_provider     insurance_company     insurance_name         insurance_provider     insurance_provider
    created_timestamp      created_at            inserted_ts            created_on             created_ts
    updated_timestamp      modified_at           last_updated_ts        updated_on             updated_ts
"""

# The single doctor name column in each system's legacy 38-column files.
_LEGACY_DOCTOR_COLUMNS = {
    "hospital_a": "doctor_name",
    "hospital_b": "vet_name",
    "hospital_c": "physician_name",
    "hospital_d": "doctor_full_name",
    "hospital_e": "staff_name",
}

_HEADERS = {
    source: names
    for source, *names in zip(
        *map(str.split, _HEADER_NAMES.strip().splitlines()), strict=True
    )
}

CANONICAL_COLUMNS = tuple(_HEADERS["hospital_a"])


@dataclass(frozen=True)
class Dialect:
    """A source system's ``column_map`` (source name to canonical name) and its legacy doctor name column."""

    column_map: Mapping[str, str]
    older_doctor_name: str

    def name_of(self, canonical_name: str) -> str:
        """Return the source system's name for a canonical column."""
        return next(
            source_name
            for source_name, mapped_name in self.column_map.items()
            if mapped_name == canonical_name
        )


COLUMN_MAPS = {
    source: dict(zip(names, CANONICAL_COLUMNS)) for source, names in _HEADERS.items()
}
DIALECTS = {
    source: Dialect(column_map, _LEGACY_DOCTOR_COLUMNS[source])
    for source, column_map in COLUMN_MAPS.items()
}
