-- Validated riders changed between the snapshot before the cut and now.
SELECT change_type, user_id, customer_name, dob, gender, email, phone, address, city, state, region, kyc_status, registration_date, is_student, corporate_id, age, dq_status, dq_reason, corporate_user_flag, student_flag, validated_at FROM (
  SELECT CASE WHEN o.__in IS NULL THEN 'INSERT' WHEN n.__in IS NULL THEN 'DELETE'
              WHEN n.customer_name IS DISTINCT FROM o.customer_name OR n.dob IS DISTINCT FROM o.dob OR n.gender IS DISTINCT FROM o.gender OR n.email IS DISTINCT FROM o.email OR n.phone IS DISTINCT FROM o.phone OR n.address IS DISTINCT FROM o.address OR n.city IS DISTINCT FROM o.city OR n.state IS DISTINCT FROM o.state OR n.region IS DISTINCT FROM o.region OR n.kyc_status IS DISTINCT FROM o.kyc_status OR n.registration_date IS DISTINCT FROM o.registration_date OR n.is_student IS DISTINCT FROM o.is_student OR n.corporate_id IS DISTINCT FROM o.corporate_id OR n.age IS DISTINCT FROM o.age OR n.dq_status IS DISTINCT FROM o.dq_status OR n.dq_reason IS DISTINCT FROM o.dq_reason OR n.corporate_user_flag IS DISTINCT FROM o.corporate_user_flag OR n.student_flag IS DISTINCT FROM o.student_flag THEN 'UPDATE' END AS change_type,
  CASE WHEN n.__in IS NULL THEN o.user_id ELSE n.user_id END AS user_id, CASE WHEN n.__in IS NULL THEN o.customer_name ELSE n.customer_name END AS customer_name, CASE WHEN n.__in IS NULL THEN o.dob ELSE n.dob END AS dob, CASE WHEN n.__in IS NULL THEN o.gender ELSE n.gender END AS gender, CASE WHEN n.__in IS NULL THEN o.email ELSE n.email END AS email, CASE WHEN n.__in IS NULL THEN o.phone ELSE n.phone END AS phone, CASE WHEN n.__in IS NULL THEN o.address ELSE n.address END AS address, CASE WHEN n.__in IS NULL THEN o.city ELSE n.city END AS city, CASE WHEN n.__in IS NULL THEN o.state ELSE n.state END AS state, CASE WHEN n.__in IS NULL THEN o.region ELSE n.region END AS region, CASE WHEN n.__in IS NULL THEN o.kyc_status ELSE n.kyc_status END AS kyc_status, CASE WHEN n.__in IS NULL THEN o.registration_date ELSE n.registration_date END AS registration_date, CASE WHEN n.__in IS NULL THEN o.is_student ELSE n.is_student END AS is_student, CASE WHEN n.__in IS NULL THEN o.corporate_id ELSE n.corporate_id END AS corporate_id, CASE WHEN n.__in IS NULL THEN o.age ELSE n.age END AS age, CASE WHEN n.__in IS NULL THEN o.dq_status ELSE n.dq_status END AS dq_status, CASE WHEN n.__in IS NULL THEN o.dq_reason ELSE n.dq_reason END AS dq_reason, CASE WHEN n.__in IS NULL THEN o.corporate_user_flag ELSE n.corporate_user_flag END AS corporate_user_flag, CASE WHEN n.__in IS NULL THEN o.student_flag ELSE n.student_flag END AS student_flag, CASE WHEN n.__in IS NULL THEN o.validated_at ELSE n.validated_at END AS validated_at
  FROM (SELECT *, TRUE AS __in FROM users_valid) n
  FULL OUTER JOIN (SELECT *, TRUE AS __in FROM users_valid_before_cut) o ON n.user_id IS NOT DISTINCT FROM o.user_id)
WHERE change_type IS NOT NULL
