-- Typed rows with the list of core rules that each breaks.
-- uses: typed_rows
SELECT *, [
           name FOR name IN [
               IF(has_positive_amount, NULL, 'amount_not_positive'), IF(has_valid_email, NULL, 'email_invalid'),
               IF(owner_id IS NULL, 'owner_id_missing', NULL), IF(pet_id IS NULL, 'pet_id_missing', NULL),
               IF(pet_name IS NULL, 'pet_name_missing', NULL), IF(visit_date IS NULL, 'visit_date_missing', NULL)
           ] IF name IS NOT NULL
       ] AS broken
FROM typed_rows
