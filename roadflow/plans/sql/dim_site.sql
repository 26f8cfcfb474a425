SELECT DISTINCT NB_SCATS_SITE, NM_REGION FROM loaded
