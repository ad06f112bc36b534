SELECT * EXCLUDE (all_filed) FROM ${all_in_group} WHERE all_filed
