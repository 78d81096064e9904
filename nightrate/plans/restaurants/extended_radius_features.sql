-- The radius features of old, new and republished listings together.
-- uses: latest_positions as sites, radius_features
SELECT radius_features.*, origin FROM radius_features JOIN sites USING (id)
