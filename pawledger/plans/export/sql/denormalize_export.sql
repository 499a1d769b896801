SELECT source_system, hospital_id || '_V' || visit_no AS visit_id, visit_date,
       hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email,
       hospital_id || '_P' || pet.pet_no AS pet_id, pet_name, species, breed, pet.gender, birth_date, weight_kg,
       microchip_number,
       hospital_id || '_O' || owner.person_no AS owner_id, owner.first_name AS owner_first_name,
       owner.last_name AS owner_last_name, owner.gender AS owner_gender, owner.dob AS owner_dob,
       owner.phone[:10] AS owner_phone, owner.email AS owner_email,
       replace(owner.address, chr(10), ', ') AS owner_address,
       owner.city AS owner_city, owner.state AS owner_state,
       hospital_id || '_D' || doctor.person_no AS doctor_id, doctor.first_name AS doctor_first_name,
       doctor.last_name AS doctor_last_name, doctor.gender AS doctor_gender, doctor.dob AS doctor_dob,
       doctor.phone[:10] AS doctor_phone, doctor.email AS doctor_email,
       replace(doctor.address, chr(10), ', ') AS doctor_address,
       doctor.city AS doctor_city, doctor.state AS doctor_state, doctor.specialization AS doctor_specialization,
       appointment_type, diagnosis_code, diagnosis_description,
       hospital_id || '_T' || visit_no AS treatment_id, treatment_name, medication_name, dosage,
       hospital_id || '_I' || visit_no AS invoice_id, invoice_amount,
       round(invoice_amount * 0.18, 2)::DECIMAL(10, 2) AS tax_amount,
       discount_amount, payment_method, payment_status, insurance_provider, created_timestamp, updated_timestamp
FROM practice_visits AS visit
JOIN practice_sites USING (site_no)
LEFT JOIN practice_pets AS pet ON pet.pet_no = visit.pet_no
LEFT JOIN practice_people AS owner ON owner.person_no = pet.owner_no
LEFT JOIN practice_people AS doctor ON doctor.person_no = visit.doctor_no
