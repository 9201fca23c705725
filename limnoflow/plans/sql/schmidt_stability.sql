SELECT * EXCLUDE (profile) FROM numbered_profiles LEFT JOIN profile_stability USING (profile)
