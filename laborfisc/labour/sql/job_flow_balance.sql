SELECT * EXCLUDE (n_late, action) FROM ${merge_late_declarations}
