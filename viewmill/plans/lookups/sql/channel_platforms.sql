SELECT DISTINCT distribution_tenant, device_platform FROM video_views
