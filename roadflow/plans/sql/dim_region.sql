SELECT DISTINCT NM_REGION FROM loaded
