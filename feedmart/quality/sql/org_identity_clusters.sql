SELECT * FROM org_clusters
