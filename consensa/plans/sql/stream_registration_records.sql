-- uses: registration_records
SELECT * FROM registration_records
