WITH ${links},
edges AS (SELECT DISTINCT source_slug, target_slug FROM links WHERE is_valid),
near AS (SELECT unnest([source_slug, target_slug]) AS slug FROM edges WHERE 'index' IN (source_slug, target_slug))
SELECT * FROM edges WHERE source_slug IN (FROM near) AND target_slug IN (FROM near)
