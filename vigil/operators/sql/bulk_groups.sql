SELECT groupid, name FROM hstgrp WHERE flags = 0
