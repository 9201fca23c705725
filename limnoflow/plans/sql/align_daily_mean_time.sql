SELECT * EXCLUDE (profile), {aligned_time} AS aligned_datetime FROM numbered_profiles
