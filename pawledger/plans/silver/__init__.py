"""Silver layer: one current, keyed row per hospital, owner, pet, doctor, medication, visit, treatment and invoice."""
