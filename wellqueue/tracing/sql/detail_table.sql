SELECT *, strftime({{run_time}}, '%Y-%m-%d %H:%M:%S') AS Calc_Date
FROM {{exclude_abandonment}} AS detail (
    Well_Name, Corp_ID, Facility_ID, Area, Route, Latitude, Longitude, Priority, Priority_Level, Description,
    Assigned_To, Choke_Status_Created_By, Choke_Status_Date, Choke_Status_Type, Choke_Status_Action,
    Choke_Status_Comments, Yesterday_Gas_Production, Clean_Average_Gas, Grouper)
